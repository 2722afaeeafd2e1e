"""Per-ticker statuses over tumbling or sliding arrival-time windows.

Quotes of short windows are dealt once by ticker and block of time; their windows are then
laid out inside each task. Long windows go through the chunked status engine keyed by
(ticker, window), so one on a hot ticker is split across tasks. Every quote of the window
counts, the first included, and nothing carries over between windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators import sequence
from tickerflow.operators.sequence import AVERAGE_LENGTH, IDENTITY, ORDER
from tickerflow.schemas import SELL

#: Fields of a window's last quote that only its published message needs.
QUOTE_FIELDS = ["type", "exchange", "currency", "volume", "experiment_case", "description"]


#: Microseconds up to which a window is short, and the windows that a block of time is long.
LONGEST_SHORT_WINDOW = 600_000_000
BLOCK_WINDOWS = 20


def _micros(df: DataFrame, interval: str) -> int:
    end = F.timestamp_micros(F.lit(0)) + F.expr(f"interval {interval}")
    return df.sparkSession.range(1).select(F.unix_micros(end)).first()[0]


def _short_window_statuses(quotes: DataFrame, length: int, step: int, avg_len: int) -> DataFrame:
    """`window_statuses` with one shuffle, of quotes and not of their copies in each window.

    A block holds the windows that start in it, and so also the quotes up to one window
    after it. Most windows hold one quote, whose status needs no ordering. Windows that do
    not overlap are blocks of their own, and their quotes are sorted once.
    """
    apart = step == length
    block = length if apart else length * BLOCK_WINDOWS
    at = F.unix_micros("arrival_ts")

    def floor(x, unit):
        return x - F.pmod(x, F.lit(unit))

    blocks = F.explode(F.array_distinct(F.array(floor(at - length + 1, block), floor(at, block))))
    rows = quotes.where(F.col("arrival_ts").isNotNull()).select(
        "ticker", *ORDER, "price", "quote_ts", *QUOTE_FIELDS, at.alias("_at"),
        (floor(at, block) if apart else blocks).alias("_block"))
    ordered = Window.partitionBy("ticker", "_block").orderBy(*ORDER)
    copy = F.lit(True)
    for c in IDENTITY:
        copy = copy & (F.lag(c).over(ordered) == F.col(c))
    rows = rows.withColumn("_copy", F.coalesce(copy, F.lit(False))).where(~F.col("_copy")).drop("_copy")
    rows = rows.withColumns({"_before": F.lag("_at").over(ordered), "_after": F.lead("_at").over(ordered)})
    if apart:
        placed = rows.withColumn("_start", F.col("_block"))
    else:
        first = floor(F.col("_at") - length, step) + step
        placed = rows.select("*", F.explode(F.sequence(first, floor(F.col("_at"), step), F.lit(step))).alias("_start"))
        placed = placed.where(floor(F.col("_start"), block) == F.col("_block"))
    alone = (F.coalesce(F.col("_before") < F.col("_start"), F.lit(True))
             & F.coalesce(F.col("_after") >= F.col("_start") + length, F.lit(True)))
    single = placed.where(alone).select(
        "*", F.lit(1).cast("long").alias("n_quotes"), F.col("price").alias("max_price"),
        F.col("price").alias("min_price"), F.lit(0).cast("decimal(19,4)").alias("diff_price"),
        F.lit(SELL).alias("trade_action"))

    inside = ordered if apart else Window.partitionBy("ticker", "_block", "_start").orderBy(*ORDER)
    run = inside.rowsBetween(Window.unboundedPreceding, 0)
    recent = inside.rowsBetween(-(avg_len - 1), 0)
    gap = F.sum("price").over(recent) - F.count("price").over(recent).cast("int") * F.col("price")
    shared = placed.where(~alone).select(
        "*", F.row_number().over(inside).cast("long").alias("n_quotes"),
        F.max("price").over(run).alias("max_price"), F.min("price").over(run).alias("min_price"),
        F.coalesce(F.col("price") - F.lag("price").over(inside), F.lit(0)).cast("decimal(19,4)").alias("diff_price"),
        sequence.signal(gap).alias("_sign"), F.lead(F.lit(True)).over(inside).isNull().alias("_last"))
    shared = shared.withColumn("trade_action", F.coalesce(F.last("_sign", ignorenulls=True).over(run), F.lit(SELL)))
    return single.unionByName(shared.where("_last").drop("_sign", "_last")).select(
        "ticker", F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + length).alias("window_end"), "n_quotes", "price", "quote_ts",
        "max_price", "min_price", "diff_price", "trade_action", *QUOTE_FIELDS)


def window_statuses(quotes: DataFrame, size: str, slide: str | None = None,
                    avg_len: int = AVERAGE_LENGTH,
                    rows_per_chunk: int | None = None) -> DataFrame:
    """One status per (ticker, window) with at least one quote. Windows are
    [start, start + size) with starts at multiples of `slide` (tumbling when None),
    aligned to the epoch. With `rows_per_chunk`, short ones are split like long ones."""
    length, step = _micros(quotes, size), _micros(quotes, slide or size)
    if rows_per_chunk is None and step <= length <= LONGEST_SHORT_WINDOW:
        return _short_window_statuses(quotes, length, step, avg_len)
    win = F.window("arrival_ts", size, slide) if slide else F.window("arrival_ts", size)
    rows = quotes.withColumn("_w", win).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")
    seq = sequence.sequence_quotes(rows, ["ticker", "window_start"], avg_len=avg_len,
                                   rows_per_chunk=rows_per_chunk or sequence.ROWS_PER_CHUNK)
    last = sequence.last_per_key(seq)
    return last.select("ticker", "window_start", "window_end",
                       F.col("total_n").alias("n_quotes"), "price", "quote_ts", "max_price",
                       "min_price", "diff_price", "trade_action", *QUOTE_FIELDS)


def tumbling_statuses(quotes: DataFrame, size: str = "30 seconds", min_quotes: int = 2,
                      platform: str = "SPARK") -> DataFrame:
    """Windows with fewer than `min_quotes` quotes are dropped."""
    out = window_statuses(quotes, size)
    return (out.where(F.col("n_quotes") >= min_quotes)
            .withColumn("platform", F.lit(platform)))


def sliding_statuses(quotes: DataFrame, size: str = "10 seconds",
                     slide: str = "1 second") -> DataFrame:
    """Single-quote windows are kept, flagged as having no result metadata."""
    out = window_statuses(quotes, size, slide)
    return out.withColumn("has_metadata", F.col("n_quotes") >= 2)
