"""Queries over the landed status topic, as functions of (spark, folder of landed tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import bars
from tickerflow.operators import statuses as st
from tickerflow.schemas import PRODUCER_ZONE
from tickerflow.sources.landed import read_table


def status_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "status_records")


def landed_statuses(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = st.land_statuses(status_records(spark, folder))
    return good


def status_history_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Typed status table, one row per distinct topic position, raw text kept."""
    return landed_statuses(spark, folder)


def status_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    _, bad = st.land_statuses(status_records(spark, folder))
    return bad


def bar_history_per_ticker(spark: SparkSession, folder: str, max_bars: int = 400) -> DataFrame:
    """The bars of each platform and ticker, as its signal sees them after a restart."""
    return bars.bar_history(status_records(spark, folder), max_bars)


def compact_status_log(spark: SparkSession, folder: str) -> DataFrame:
    return st.compact_log(status_records(spark, folder))


def short_content_ids(spark: SparkSession, folder: str) -> DataFrame:
    return st.short_content_ids(status_records(spark, folder))


def latest_status_per_platform(spark: SparkSession, folder: str) -> DataFrame:
    return st.latest_per_platform(landed_statuses(spark, folder))


def platform_status_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return st.platform_agreement(landed_statuses(spark, folder))


def status_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return st.consistency_check(landed_statuses(spark, folder))


def status_record_latency(spark: SparkSession, folder: str, zone: str = PRODUCER_ZONE) -> DataFrame:
    return st.record_latency(landed_statuses(spark, folder), zone)


# Cross-check SQL (DuckDB dialect) for the compacted log, compared with the query in tests.
COMPACT_STATUS_LOG_SQL = """
SELECT partition, key, "offset", record_ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) AS r
  FROM status_records WHERE key IS NOT NULL)
WHERE r = 1
"""
