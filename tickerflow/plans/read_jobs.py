"""Queries on how a consumer read the quote topic: gaps, lag, late windows, and their repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import backfill, reads
from tickerflow.plans.quote_jobs import decoded_quotes, instant_bucket, quote_records
from tickerflow.session import new_work_dir
from tickerflow.sources.landed import read_table, stream_table
from tickerflow.streaming import deliveries
from tickerflow.streaming.jobs import AVAILABLE_NOW


def topic_reads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_reads")


def unread_topic_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The stretches of the quote topic that the consumer never read, so they can be read again."""
    return reads.unread_runs(quote_records(spark, folder), topic_reads(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How many records the consumer was behind the topic's end, per partition and minute."""
    return reads.consumer_lag(quote_records(spark, folder), topic_reads(spark, folder))


def window_close_latency(spark: SparkSession, folder: str, size: int = 30, delay: int = 0) -> DataFrame:
    """How long after its end each arrival-time window of `size` seconds could be published,
    and how far topic partitions lagged behind each other, to choose the `delay`."""
    quotes = decoded_quotes(spark, folder).select("partition", "offset", "arrival_ts")
    seen = reads.with_reads(quotes, topic_reads(spark, folder), topic=quote_records(spark, folder)).where("n_reads > 0")
    work = new_work_dir(spark, "window-delays")
    seen.groupBy(instant_bucket(F.col("arrival_ts"), size).alias("window_start"), F.col("first_read_at").alias("read_at")).agg(
        F.count(F.lit(1)).alias("n_quotes"), F.max("arrival_ts").alias("newest")).write.parquet(f"{work}/reads")
    return reads.window_delays(spark.read.parquet(f"{work}/reads"), size, delay)


def redelivered_quote_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quote table after landing every delivery of the topic, repeated and late ones too."""
    work = new_work_dir(spark, "deliveries")
    query = deliveries.run_deliveries(quote_records(spark, folder), stream_table(spark, folder, "topic_reads"),
                                      work, f"{work}/checkpoint", AVAILABLE_NOW)
    query.awaitTermination()
    return deliveries.merged_quotes(spark, work)


def missed_quote_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the statuses of the quotes that were read, then merges those that were skipped."""
    work = new_work_dir(spark, "backfill")
    quotes = decoded_quotes(spark, folder).select("partition", "offset", "arrival_ts", "ticker", "price", "quote_ts")
    marked = reads.with_reads(quotes, topic_reads(spark, folder), topic=quote_records(spark, folder))
    marked.drop("first_read_at").write.parquet(f"{work}/quotes")
    quotes = spark.read.parquet(f"{work}/quotes")
    backfill.stored_statuses(quotes.where("n_reads > 0")).write.parquet(f"{work}/statuses")
    backfill.backfill(spark.read.parquet(f"{work}/statuses"), quotes).write.parquet(f"{work}/backfilled")
    return spark.read.parquet(f"{work}/backfilled")


# Cross-check SQL (DuckDB dialect), compared with the queries in tests.
UNREAD_TOPIC_RANGES_SQL = """
WITH positions AS (
  SELECT partition, "offset", min(record_ts) AS first_ts, max(record_ts) AS last_ts,
         bool_or(EXISTS (SELECT 1 FROM topic_reads r WHERE r.partition = q.partition
                         AND r.from_offset <= q."offset" AND q."offset" < r.until_offset)) AS seen
  FROM quote_records q GROUP BY partition, "offset"),
numbered AS (
  SELECT *, count(*) FILTER (seen) OVER (PARTITION BY partition ORDER BY "offset") AS before
  FROM positions)
SELECT partition, min("offset") AS from_offset, max("offset") AS last_offset,
       count(*) AS n_records, min(first_ts) AS first_ts, max(last_ts) AS last_ts
FROM numbered WHERE NOT seen GROUP BY partition, before
"""

CONSUMER_LAG_SQL = """
WITH polls AS (
  SELECT *, max(until_offset) OVER (before ROWS UNBOUNDED PRECEDING) AS reached,
         max(until_offset) OVER (before ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached_before
  FROM topic_reads WINDOW before AS (PARTITION BY partition ORDER BY read_at, read_id)),
heads AS (
  SELECT partition, record_ts, max(max("offset")) OVER (PARTITION BY partition ORDER BY record_ts) AS head
  FROM quote_records GROUP BY partition, record_ts),
lags AS (
  SELECT p.*, greatest(coalesce(h.head + 1 - p.reached, 0), 0) AS lag
  FROM polls p ASOF LEFT JOIN heads h ON h.partition = p.partition AND p.read_at >= h.record_ts)
SELECT partition, date_trunc('minute', read_at) AS minute, count(*) AS n_reads,
       count(*) FILTER (from_offset < reached_before) AS n_again, max(lag) AS max_lag,
       arg_max(lag, (read_at, read_id)) AS last_lag
FROM lags GROUP BY ALL
"""
