"""Ordered per-ticker analytics that stay parallel when one ticker holds much of the data.

Every status value is a prefix computation over a ticker's quotes in arrival order:
running high and low, the previous price, a 12-quote moving average, the last
decisive buy/sell signal, and the repaired bar time. A plain
`Window.partitionBy("ticker")` would put a hot ticker's whole history into one task.
Instead the quotes are cut into *chunks*: contiguous arrival-time ranges of one ticker,
sized from a cheap count so that no chunk holds more than `rows_per_chunk` rows.

1. Each chunk is sorted within its task (one shuffle, keyed by ticker and chunk);
   identical landed copies are dropped there, as they sort next to each other.
2. A small carry table, one row per chunk, holds what each chunk must know about the
   quotes before it: their count, high, low, last 11 prices, last decisive signal,
   last times and bar-time offset. It is built with window functions over the
   chunks of a ticker, whose number is bounded by the row count / `rows_per_chunk`.
   Only tickers that were split need it, so only their quotes are read for it.
3. The carry is joined back by (ticker, chunk) and every row is finished locally.

The signal is computed exactly in decimals: with prices p[1..i] and k = min(i, L),
gap[i] = sum(p[i-k+1..i]) - k * p[i]; the action is BUY when gap > 0, SELL when
gap < 0, else the previous action; the first action is SELL. A gap only looks back
L-1 prices, so the last 11 prices of earlier chunks are all a chunk needs.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.schemas import BUY, SELL

ORDER = ["arrival_ts", "partition", "offset"]
IDENTITY = ["partition", "offset"]
AVERAGE_LENGTH = 12
ROWS_PER_CHUNK = 2_000_000

_SUM = "decimal(30,4)"
_CHUNK = "_chunk"
_SPLIT = "_split"
_OBSERVATION_IDS = itertools.count()


def _epoch_seconds(wall_time: Column) -> Column:
    """A TIMESTAMP_NTZ read as UTC, in whole seconds since the epoch."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall_time)


def _sum_prices(prices: Column) -> Column:
    return F.aggregate(prices, F.lit(0).cast(_SUM), lambda acc, x: (acc + x).cast(_SUM))


def signal(gap: Column) -> Column:
    return F.when(gap > 0, F.lit(BUY)).when(gap < 0, F.lit(SELL))


def order_measure(col: str, dtype: str) -> Column:
    """A number that never decreases along the order column, used to cut chunks."""
    if dtype == "timestamp":
        return F.unix_micros(F.col(col)).cast("double")
    if dtype == "timestamp_ntz":
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"),
                                F.col(col)).cast("double")
    return F.col(col).cast("double")


def assign_chunks(rows: DataFrame, keys: list[str], measure: Column,
                  rows_per_chunk: int = ROWS_PER_CHUNK,
                  sizing: DataFrame | None = None) -> DataFrame:
    """Add `_chunk`: each key's range of `measure` split into equal-width pieces.

    `measure` must never decrease along the key's order, so every chunk is a contiguous
    run of that order. Only keys above `rows_per_chunk` rows are split; all others are
    chunk 0. The split table lists only those keys, so it has at most
    total rows / rows_per_chunk rows of a few numbers each, which bounds the broadcast.
    `_split` tells whether the row's key is one of them.

    `sizing`, when given, is a cheaper stand-in for `rows` with the key columns and `_m`
    (for example the raw records before decoding); counts only size the chunks, so a
    superset is fine, and every row still lands in exactly one chunk.
    """
    rows = rows.withColumn("_m", measure)
    hot = (
        (sizing if sizing is not None else rows).groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
        .where(F.col("_n") > rows_per_chunk)
        .select(*keys, F.ceil(F.col("_n") / F.lit(rows_per_chunk)).cast("long").alias("_parts"),
                "_lo", "_hi")
    )
    width = (F.col("_hi") - F.col("_lo")) / F.col("_parts")
    chunk = F.least(F.col("_parts") - 1,
                    F.floor((F.col("_m") - F.col("_lo")) / width).cast("long"))
    chunk = F.when(width > 0, chunk).otherwise(F.lit(0).cast("long"))
    return (rows.join(F.broadcast(hot), keys, "left")
            .withColumns({_CHUNK: F.coalesce(chunk, F.lit(0).cast("long")), _SPLIT: F.col("_parts").isNotNull()})
            .drop("_parts", "_lo", "_hi", "_m"))


def sequence_quotes(quotes: DataFrame, key: str | list[str] = "ticker",
                    order: list[str] | None = None, identity: list[str] | None = None,
                    avg_len: int = AVERAGE_LENGTH, rows_per_chunk: int = ROWS_PER_CHUNK,
                    dedupe: bool = True, sizing: DataFrame | None = None,
                    initial: DataFrame | None = None) -> DataFrame:
    """Every quote with the status after it.

    Input: one row per landed quote (identical copies allowed when `dedupe`), with the
    key column(s), the `order` columns (the first one a timestamp or number that leads
    the order), `price` DECIMAL(18,4) and `quote_ts` TIMESTAMP_NTZ. Added columns:

    n (1-based position), total_n, max_price, min_price, diff_price, window_n,
    window_sum, sma, gap, trade_action, prev_action (action after the previous quote),
    prev_arrival, prev_quote_ts, max_prev_quote_ts, bar_end.

    `sizing` optionally gives a cheap superset of (key columns, `_m` = order measure) used
    only to decide which keys to split (see `assign_chunks`).

    `initial` optionally carries each key's state from quotes folded earlier (see
    `carry_state`): columns keys, n_quotes, max_price, min_price, last_prices (up to L-1,
    oldest first) and trade_action. It enters the carry as a chunk before all others, so
    positions, extremes, averages and the signal continue where they stopped.
    """
    order = order or ORDER
    identity = identity if identity is not None else IDENTITY
    if avg_len < 1:
        raise ValueError("avg_len must be at least 1")
    L = avg_len
    M = max(L - 1, 1)
    arrival = order[0]
    keys = [key] if isinstance(key, str) else list(key)

    measure = order_measure(arrival, quotes.schema[arrival].dataType.typeName())
    part = [*keys, _CHUNK]
    dealt = assign_chunks(quotes, keys, measure, rows_per_chunk, sizing).repartition(*part)
    # The dealt rows feed both the carry table and the final pass. This metric reads every
    # column, so neither branch can prune the rows differently: Spark decodes and shuffles
    # once, then reuses the exchange.
    dealt = dealt.observe(f"dealt_rows_{next(_OBSERVATION_IDS)}",
                          F.count(F.when(F.col(_CHUNK) >= 0, F.struct("*"))).alias("rows"))
    w = Window.partitionBy(*part).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    recent = w.rowsBetween(-(L - 1), 0)
    whole = Window.partitionBy(*part)

    t = _epoch_seconds(F.col("quote_ts"))

    def within_chunks(rows: DataFrame) -> DataFrame:
        if dedupe and identity:
            same = reduce(lambda a, b: a & b, [F.lag(c).over(w) == F.col(c) for c in identity])
            rows = (rows.withColumn("_copy", F.coalesce(same, F.lit(False)))
                    .where(~F.col("_copy")).drop("_copy"))
        return rows.withColumn("_rn", F.row_number().over(w)).select(
            "*",
            F.count(F.lit(1)).over(whole).alias("_cnt"),
            F.max("price").over(run).alias("_in_max"),
            F.min("price").over(run).alias("_in_min"),
            F.lag("price").over(w).alias("_prev_in"),
            F.sum("price").over(recent).alias("_s_in"),
            F.count("price").over(recent).alias("_c_in"),
            F.lag(arrival).over(w).alias("_prev_arr_in"),
            F.lag("quote_ts").over(w).alias("_prev_qts_in"),
            F.max("quote_ts").over(before).alias("_max_qts_in"),
            F.max(t - F.col("_rn")).over(run).alias("_m_in"),
        )

    tail_gap = F.col("_s_in") - F.lit(L) * F.col("price")
    tail_sign = F.when(F.col("_rn") >= L, signal(tail_gap))

    def ordered_prices(cond: Column) -> Column:
        pairs = F.sort_array(F.collect_list(F.when(cond, F.struct(F.col("_rn"), F.col("price")))))
        return F.transform(pairs, lambda x: x["price"])

    chunks = within_chunks(dealt.where(_SPLIT)).groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("price").alias("_cmax"),
        F.min("price").alias("_cmin"),
        ordered_prices(F.col("_rn") > F.col("_cnt") - M).alias("_last_prices"),
        ordered_prices(F.col("_rn") <= M).alias("_first_prices"),
        F.max(F.when(tail_sign.isNotNull(), F.struct(F.col("_rn"), tail_sign.alias("s"))))["s"]
        .alias("_tail_sign"),
        F.max_by(F.col(arrival), F.col("_rn")).alias("_last_arr"),
        F.max_by(F.col("quote_ts"), F.col("_rn")).alias("_last_qts"),
        F.max("quote_ts").alias("_max_qts"),
        F.max(t - F.col("_rn")).alias("_m_rel"),
    )

    if initial is not None:
        start = initial.select(
            *keys, F.lit(-1).cast("long").alias(_CHUNK), F.col("n_quotes").alias("_n"),
            F.col("max_price").alias("_cmax"), F.col("min_price").alias("_cmin"),
            F.col("last_prices").alias("_last_prices"),
            F.array().cast("array<decimal(18,4)>").alias("_first_prices"),
            F.col("trade_action").alias("_tail_sign"))
        # A key in one piece takes the stored state as it is.
        whole_keys = initial.join(chunks.select(*keys).distinct(), keys, "left_anti").select(
            *keys, F.lit(0).cast("long").alias(_CHUNK), F.lit(0).cast("long").alias("_n"))
        chunks = (chunks.unionByName(start, allowMissingColumns=True)
                  .unionByName(whole_keys, allowMissingColumns=True))

    wc = Window.partitionBy(*keys).orderBy(_CHUNK)
    prior = wc.rowsBetween(Window.unboundedPreceding, -1)
    prev_prices = F.flatten(F.collect_list("_last_prices").over(wc.rowsBetween(-M, -1)))
    chunks = chunks.select(
        "*",
        F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_base"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_total"),
        F.max("_cmax").over(prior).alias("_prev_max"),
        F.min("_cmin").over(prior).alias("_prev_min"),
        F.slice(prev_prices, F.greatest(F.size(prev_prices) - M + 1, F.lit(1)), M).alias("_prev_prices"),
        F.lag("_last_arr").over(wc).alias("_prev_last_arr"),
        F.lag("_last_qts").over(wc).alias("_prev_last_qts"),
        F.max("_max_qts").over(prior).alias("_prev_max_qts"),
    )
    # Signals of a chunk's first L-1 quotes, whose averages reach into earlier chunks.
    all_p = F.concat(F.col("_prev_prices"), F.col("_first_prices"))
    m = F.size("_prev_prices")

    def first_gap(j: Column) -> Column:
        k = F.least(F.col("_base") + j, F.lit(L))
        window = F.slice(all_p, m + j - k + 1, k)
        return _sum_prices(window) - k * F.element_at(all_p, m + j)

    gaps = F.transform(F.sequence(F.lit(1), F.greatest(F.size("_first_prices"), F.lit(1))),
                       first_gap)
    gaps = F.when(F.size("_first_prices") > 0, gaps)
    first_sign = F.aggregate(gaps, F.lit(None).cast("string"),
                             lambda acc, g: F.coalesce(signal(g), acc))
    chunks = chunks.withColumn("_chunk_sign", F.coalesce(F.col("_tail_sign"), first_sign))
    chunks = chunks.withColumn("_m_abs", F.col("_m_rel") - F.col("_base"))
    chunks = chunks.select(
        *part, "_base", "_total", "_prev_max", "_prev_min", "_prev_prices", "_prev_last_arr",
        "_prev_last_qts", "_prev_max_qts",
        F.last("_chunk_sign", ignorenulls=True).over(prior).alias("_prev_action"),
        F.max("_m_abs").over(prior).alias("_prev_m"),
    )

    # Without stored states there is one row per chunk of the split keys (see `assign_chunks`).
    out = within_chunks(dealt).join(chunks if initial is not None else F.broadcast(chunks), part, "left")
    none = F.array().cast("array<decimal(18,4)>")
    out = out.withColumns({
        "_base": F.coalesce("_base", F.lit(0)), "_prev_prices": F.coalesce("_prev_prices", none),
        "total_n": F.coalesce("_total", F.lit(0)) + F.when(F.col(_SPLIT), F.lit(0)).otherwise(F.col("_cnt"))})
    pos = F.col("_base") + F.col("_rn")
    k = F.least(pos, F.lit(L))
    need = k - F.col("_c_in")
    carry_sum = F.when(
        need > 0,
        _sum_prices(F.slice("_prev_prices", F.size("_prev_prices") - need + 1, need)),
    ).otherwise(F.lit(0).cast(_SUM))
    window_sum = (F.coalesce(F.col("_s_in"), F.lit(0)) + carry_sum).cast(_SUM)
    gap = (window_sum - k * F.col("price")).cast("decimal(38,4)")
    prev_price = F.coalesce(F.col("_prev_in"), F.try_element_at("_prev_prices", F.lit(-1)))
    out = out.select(
        "*",
        pos.alias("n"),
        F.greatest("_in_max", "_prev_max").alias("max_price"),
        F.least("_in_min", "_prev_min").alias("min_price"),
        F.coalesce(F.col("price") - prev_price, F.lit(0)).cast("decimal(19,4)").alias("diff_price"),
        k.cast("int").alias("window_n"),
        window_sum.alias("window_sum"),
        (window_sum.cast("double") / k).alias("sma"),
        gap.alias("gap"),
        signal(gap).alias("_sign"),
        F.coalesce(F.col("_prev_arr_in"), F.col("_prev_last_arr")).alias("prev_arrival"),
        F.coalesce(F.col("_prev_qts_in"), F.col("_prev_last_qts")).alias("prev_quote_ts"),
        F.greatest("_max_qts_in", "_prev_max_qts").alias("max_prev_quote_ts"),
        F.timestamp_seconds(pos + F.greatest(F.col("_m_in") - F.col("_base"), F.col("_prev_m")))
        .alias("bar_end"),
    )
    action = F.coalesce(F.last("_sign", ignorenulls=True).over(run), F.col("_prev_action"),
                        F.lit(SELL))
    out = out.withColumn("trade_action", action)
    prev_action = F.coalesce(
        F.lag("trade_action").over(w),
        F.when(F.col("_base") > 0, F.coalesce(F.col("_prev_action"), F.lit(SELL))),
    )
    out = out.withColumn("prev_action", prev_action)
    return out.drop(*[c for c in out.columns if c.startswith("_") and c != _CHUNK])


def last_per_key(seq: DataFrame) -> DataFrame:
    """The row of each key that is last in order. Its position is the key's row count, so no
    other row is compared or shuffled."""
    return seq.where(F.col("n") == F.col("total_n"))


def prefix_over_chunks(rows: DataFrame, key: str | list[str], flag: str,
                       pos: str = "n") -> DataFrame:
    """For rows flagged true, their 1-based count among flagged rows of the key and the
    position of the previous flagged row, computed chunk by chunk.

    Adds `flag_no` and `prev_flag_pos` (NULL for the first) to the flagged rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    part = [*keys, _CHUNK]
    flagged = rows.where(F.col(flag))
    w = Window.partitionBy(*part).orderBy(pos)
    flagged = flagged.select("*", F.row_number().over(w).alias("_fn"),
                             F.lag(pos).over(w).alias("_prev_in"))
    per_chunk = flagged.groupBy(*part).agg(F.count(F.lit(1)).alias("_nf"),
                                           F.max(pos).alias("_last_pos"))
    wc = Window.partitionBy(*keys).orderBy(_CHUNK)
    prior = wc.rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.select(
        *part,
        F.coalesce(F.sum("_nf").over(prior), F.lit(0)).alias("_fbase"),
        F.max("_last_pos").over(prior).alias("_fprev"),
    )
    out = flagged.join(per_chunk, part, "inner")
    return out.select(
        *[c for c in rows.columns],
        (F.col("_fbase") + F.col("_fn")).alias("flag_no"),
        F.coalesce(F.col("_prev_in"), F.col("_fprev")).alias("prev_flag_pos"),
    )


def ordered_rank(rows: DataFrame, keys: list[str], order: list[str], measure: Column,
                 rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Add `rank_in_key`, the 1-based position of each row in its key's order, without
    putting a whole key into one task: rows are ranked within chunks of the order
    `measure` and offset by the row count of earlier chunks."""
    rows = assign_chunks(rows, keys, measure, rows_per_chunk)
    part = [*keys, _CHUNK]
    w = Window.partitionBy(*part).orderBy(*order)
    rows = rows.withColumn("_rn", F.row_number().over(w))
    per_chunk = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    wc = Window.partitionBy(*keys).orderBy(_CHUNK)
    per_chunk = per_chunk.select(
        *part, F.coalesce(F.sum("_n").over(wc.rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(0)).alias("_base"))
    out = rows.join(per_chunk, part, "inner")
    return out.withColumn("rank_in_key", F.col("_base") + F.col("_rn")).drop("_rn", "_base", _CHUNK, _SPLIT)
