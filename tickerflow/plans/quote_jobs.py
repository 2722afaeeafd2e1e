"""Queries over the landed quote topic, each a function of (spark, folder of landed tables).

Quotes are decoded from raw records with the exact rules of the typed landing table.
In production, run `quote_history_landing` once and point the analytics at the
written table instead; they take any DataFrame with the typed quote columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions import codecs
from tickerflow.operators import landing, sequence, status, trades, windows
from tickerflow.session import new_work_dir
from tickerflow.sources.landed import read_table


def quote_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_records")


def decoded_quotes(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Usable quotes, one row per landed record; identical copies are removed downstream."""
    return landing.quotes_from_records(quote_records(spark, folder), strict)


def instant_bucket(ts, seconds: int):
    """An instant floored to a multiple of `seconds` since the epoch (UTC), whatever the
    session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds))


def record_sizing(records: DataFrame) -> DataFrame:
    """Ticker and arrival of every landed record, read without decoding the whole message:
    enough to decide which tickers are hot. Only messages whose ticker does not stand there
    in plain letters are parsed for it."""
    plain = F.nullif(F.regexp_extract("value", r'"ticker"\s*:\s*"([^"\\]+)"', 1), F.lit(""))
    return records.select(F.coalesce(plain, F.get_json_object("value", "$.ticker")).alias("ticker"),
                          sequence.order_measure("record_ts", "timestamp").alias("_m"))


#: What a ticker's statuses are worked out from.
STATUS_INPUT = ["partition", "offset", "arrival_ts", "ticker", "price", "quote_ts"]


def sequenced(spark: SparkSession, folder: str, fields: list[str] | None = None, **kw) -> DataFrame:
    """Every usable quote with the status after it (see `sequence.sequence_quotes`), and the
    quote's other `fields`: those not named are neither decoded nor shuffled."""
    records = quote_records(spark, folder)
    quotes = landing.quotes_from_records(records).select(*STATUS_INPUT, *(fields or []))
    return sequence.sequence_quotes(quotes, sizing=record_sizing(records), **kw)


def quote_history_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Typed quote table: one row per distinct topic position holding a usable quote."""
    quotes, _ = landing.land_quotes(quote_records(spark, folder))
    return quotes


def quote_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected quote records with the first reason each is unusable."""
    _, rejects = landing.land_quotes(quote_records(spark, folder))
    return rejects


def strict_quote_validation(spark: SparkSession, folder: str) -> DataFrame:
    decoded = landing.decode_quote_records(landing.distinct_positions(quote_records(spark, folder)))
    lenient = F.col("reason").isNull()
    return decoded.select(
        "partition", "offset", lenient.alias("lenient_ok"),
        (lenient & (F.size("unknown_fields") == 0)).alias("strict_ok"), "unknown_fields")


def ticker_status(spark: SparkSession, folder: str) -> DataFrame:
    return status.ticker_status(sequenced(spark, folder, windows.QUOTE_FIELDS))


def status_history(spark: SparkSession, folder: str) -> DataFrame:
    return status.status_history(sequenced(spark, folder))


def moving_average(spark: SparkSession, folder: str, length: int = 12) -> DataFrame:
    return status.moving_average(sequenced(spark, folder, avg_len=length))


def trade_signal_flips(spark: SparkSession, folder: str) -> DataFrame:
    return status.signal_flips(sequenced(spark, folder))


def signal_share_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    return status.signal_share(sequenced(spark, folder))


def monotonic_bar_time(spark: SparkSession, folder: str) -> DataFrame:
    return status.bar_times(sequenced(spark, folder))


def tick_bars(spark: SparkSession, folder: str, duration_ms: int = 100) -> DataFrame:
    return status.tick_bars(sequenced(spark, folder, ["volume"]), duration_ms)


def recent_bars(spark: SparkSession, folder: str, max_bars: int = 400) -> DataFrame:
    return status.recent_bars(sequenced(spark, folder, ["volume"]), max_bars)


def out_of_order_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return status.out_of_order(sequenced(spark, folder))


def quote_arrival_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return status.arrival_gaps(sequenced(spark, folder))


def duplicate_quote_records(spark: SparkSession, folder: str) -> DataFrame:
    """Message texts found at two or more topic positions (producer retries)."""
    rec = quote_records(spark, folder)
    out = rec.groupBy("value").agg(
        F.count_distinct("partition", "offset").alias("n_positions"),
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("partition")).alias("partitions"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
    )
    return out.where(F.col("n_positions") >= 2)


def quote_rate_by_ticker_hour(spark: SparkSession, folder: str) -> DataFrame:
    quotes = quote_history_landing(spark, folder)
    hour = instant_bucket(F.col("arrival_ts"), 3600)
    per = quotes.groupBy("ticker", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("hour_start").agg(F.sum("n").alias("_hour_n"))
    return (per.join(totals, "hour_start")
            .select("ticker", "hour_start", "n", (F.col("n") / F.col("_hour_n")).alias("share")))


def offered_load_by_case(spark: SparkSession, folder: str) -> DataFrame:
    decoded = landing.decode_quote_records(landing.distinct_positions(quote_records(spark, folder)))
    quotes = decoded.where(F.col("reason").isNull())
    minute = instant_bucket(F.col("arrival_ts"), 60)
    out = quotes.groupBy("experiment_case", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.sum(F.octet_length("value")).cast("bigint").alias("n_bytes"),
    )
    return out.withColumn("kb_per_s", F.col("n_bytes") / 1024.0 / 60.0)


def instrument_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's most common (type, exchange, currency), its variants and active span."""
    quotes = quote_history_landing(spark, folder)
    combo = quotes.groupBy("ticker", "type", "exchange", "currency").agg(
        F.count(F.lit(1)).alias("_n"), F.min("arrival_ts").alias("_first"),
        F.max("arrival_ts").alias("_last"))
    # Most rows first, then the smallest combination with nulls first.
    rank_key = F.struct(
        (-F.col("_n")).alias("n"),
        F.col("type").isNotNull().alias("t0"), F.col("type").alias("t"),
        F.col("exchange").isNotNull().alias("e0"), F.col("exchange").alias("e"),
        F.col("currency").isNotNull().alias("c0"), F.col("currency").alias("c"))
    best = F.min_by(F.struct("type", "exchange", "currency"), rank_key)
    out = combo.groupBy("ticker").agg(
        best.alias("_best"),
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("_n").alias("n_quotes"),
        F.min("_first").alias("first_arrival"),
        F.max("_last").alias("last_arrival"),
    )
    return out.select("ticker", "_best.type", "_best.exchange", "_best.currency", "n_variants",
                      "n_quotes", "first_arrival", "last_arrival")


def quote_republish_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical quote JSON keyed by ticker, so a keyed topic keeps each ticker's order."""
    quotes = quote_history_landing(spark, folder)
    value = codecs.quote_json(*[F.col(c) for c in [
        "ticker", "type", "exchange", "price", "currency", "volume", "quote_ts",
        "experiment_case", "description"]])
    return quotes.select("partition", "offset", F.col("ticker").alias("key"), value.alias("value"))


# Cross-check SQL (DuckDB dialect) for repeated messages, compared with the query in tests.
DUPLICATE_QUOTE_RECORDS_SQL = """
SELECT value, count(DISTINCT (partition, "offset")) AS n_positions, count(*) AS n_rows,
       list_sort(list_distinct(list(partition))) AS partitions,
       min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM quote_records GROUP BY value
HAVING count(DISTINCT (partition, "offset")) >= 2
"""


def tumbling_status(spark: SparkSession, folder: str, size: str = "30 seconds",
                    platform: str = "SPARK") -> DataFrame:
    """Status of each ticker's quotes within fixed arrival-time windows (at least 2 quotes)."""
    return windows.tumbling_statuses(decoded_quotes(spark, folder), size, platform=platform).drop(*windows.QUOTE_FIELDS)


def sliding_status(spark: SparkSession, folder: str, size: str = "10 seconds",
                   slide: str = "1 second") -> DataFrame:
    """Status over sliding arrival-time windows, with strict decoding."""
    return windows.sliding_statuses(decoded_quotes(spark, folder, strict=True), size, slide).drop(*windows.QUOTE_FIELDS)


def signal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What following the buy/sell signal would have earned on each ticker."""
    return trades.backtest(sequenced(spark, folder))


def price_candles(spark: SparkSession, folder: str, interval_s: int = 3600) -> DataFrame:
    """Open, high, low and close price per ticker and interval of the quotes' own time."""
    decoded = landing.decode_quote_records(quote_records(spark, folder))
    return trades.candles(trades.candle_parts(trades.without_retries(decoded), interval_s))


def incremental_status_upsert(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Build the stored status table from records before `cutoff`, then merge the rest.

    Each run writes a new version of the table under the shared folder; the returned
    table equals `ticker_status` over all records. Without a cutoff, the midpoint of the
    records' arrival span is used.
    """
    records = quote_records(spark, folder)
    if cutoff is None:
        span = records.agg(F.min("record_ts").alias("lo"), F.max("record_ts").alias("hi")).first()
        if span.lo is None:
            cutoff = span.lo
        else:
            cutoff = span.lo + (span.hi - span.lo) / 2
    work = new_work_dir(spark, "status-upsert")

    def batch(name: str, part: Column) -> DataFrame:
        """The quotes of some records, stored, as a merge reads them several times."""
        landing.quotes_from_records(records.where(part)).select(*STATUS_INPUT).write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    before = batch("before", F.col("record_ts") < F.lit(cutoff))
    after = batch("after", F.col("record_ts") >= F.lit(cutoff))
    status.upsert_statuses(None, before).write.parquet(f"{work}/v1")
    status.upsert_statuses(spark.read.parquet(f"{work}/v1"), after).write.parquet(f"{work}/v2")
    table = spark.read.parquet(f"{work}/v2")
    return table.select("ticker", "price", "quote_ts", "max_price", "min_price", "diff_price",
                        "trade_action", "n_quotes")
