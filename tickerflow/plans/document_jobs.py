"""Dashboard queries over the stored status documents, as functions of (spark, folder)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import comparison, reindex, reports
from tickerflow.plans.quote_jobs import quote_history_landing
from tickerflow.schemas import PRODUCER_ZONE
from tickerflow.session import new_work_dir
from tickerflow.sources.landed import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "status_documents")


def latency_by_platform_case(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latency_by_platform_case(documents(spark, folder))


def count_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_terms(documents(spark, folder), "streamPlatform", 5, "platform")


def count_by_case(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_terms(documents(spark, folder), "experimentCase", 5, "experiment_case")


def latency_time_series(spark: SparkSession, folder: str, interval_s: int = 3600) -> DataFrame:
    return reports.latency_time_series(documents(spark, folder), interval_s)


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_options(documents(spark, folder))


def message_overview(spark: SparkSession, folder: str, limit: int = 500) -> DataFrame:
    return reports.message_overview(documents(spark, folder), limit)


def dashboard_filter(spark: SparkSession, folder: str, cases: list[str] | None = None,
                     platforms: list[str] | None = None, time_from: datetime | None = None,
                     time_to: datetime | None = None) -> DataFrame:
    return reports.dashboard_filter(documents(spark, folder), cases, platforms, time_from, time_to)


def latency_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latency_percentiles_approx(documents(spark, folder))


def platform_latency_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.platform_latency_ranking(documents(spark, folder))


def document_rate_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return reports.document_rate_by_platform(documents(spark, folder))


def experiment_case_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.experiment_case_summary(documents(spark, folder))


def current_documents(spark: SparkSession, folder: str) -> DataFrame:
    return reports.current_documents(documents(spark, folder))


def slowest_documents(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.slowest_documents(documents(spark, folder), k)


def document_reindex_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the search index anew from the stored documents, and a quarantine of those
    without a status. Each run makes a new version; equal documents give an equal one."""
    work = new_work_dir(spark, "reindex")
    index, rejected = reindex.rebuild_index(documents(spark, folder))
    index.write.parquet(f"{work}/index")
    rejected.write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/index")


def latency_by_offered_load(spark: SparkSession, folder: str, zone: str = PRODUCER_ZONE) -> DataFrame:
    """Each platform's latency by the number of quotes that arrived in the same minute."""
    return comparison.latency_by_load(quote_history_landing(spark, folder), documents(spark, folder), zone)


def platform_latency_odds(spark: SparkSession, folder: str) -> DataFrame:
    """For each case, how likely one platform is to be faster than another."""
    return comparison.latency_odds(documents(spark, folder))


# Cross-check SQL (DuckDB dialect, tables as views under their names) that states each
# report independently of the DataFrame code; the tests compare the two.

COUNT_BY_PLATFORM_SQL = """
WITH c AS (SELECT streamPlatform AS platform, count(*) AS n FROM status_documents
           WHERE streamPlatform IS NOT NULL GROUP BY 1),
     t AS (SELECT * FROM c ORDER BY n DESC, platform ASC LIMIT 5)
SELECT platform, n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, platform ASC) AS INTEGER) AS rank
FROM t
"""

COUNT_BY_CASE_SQL = """
WITH c AS (SELECT experimentCase AS experiment_case, count(*) AS n FROM status_documents
           WHERE experimentCase IS NOT NULL GROUP BY 1),
     t AS (SELECT * FROM c ORDER BY n DESC, experiment_case ASC LIMIT 5)
SELECT experiment_case, n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, experiment_case ASC) AS INTEGER) AS rank
FROM t
"""

LATENCY_BY_PLATFORM_CASE_SQL = """
WITH d AS (SELECT * FROM status_documents
           WHERE streamPlatform IS NOT NULL AND experimentCase IS NOT NULL),
     p AS (SELECT DISTINCT streamPlatform FROM d ORDER BY streamPlatform DESC LIMIT 5),
     pc AS (SELECT streamPlatform, experimentCase,
                   row_number() OVER (PARTITION BY streamPlatform ORDER BY experimentCase DESC) AS r
            FROM (SELECT DISTINCT streamPlatform, experimentCase FROM d
                  WHERE streamPlatform IN (SELECT streamPlatform FROM p)))
SELECT d.streamPlatform AS platform, d.experimentCase AS experiment_case, count(*) AS n,
       quantile_cont(processingTimeInMillis, 0.5)::DOUBLE AS median_ms
FROM d JOIN pc USING (streamPlatform, experimentCase)
WHERE pc.r <= 5
GROUP BY 1, 2
"""

LATENCY_TIME_SERIES_SQL = """
WITH d AS (SELECT to_timestamp(floor(epoch(timestamp) / 3600) * 3600)::TIMESTAMP AS bucket_start,
                  streamPlatform AS platform, processingTimeInMillis AS ms
           FROM status_documents WHERE streamPlatform IS NOT NULL),
     g AS (SELECT bucket_start, platform, count(*) AS n,
                  quantile_cont(ms, 0.5)::DOUBLE AS median_ms FROM d GROUP BY 1, 2)
SELECT bucket_start, platform, n, median_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket_start ORDER BY platform DESC) AS r FROM g)
WHERE r <= 5
"""

FILTER_OPTIONS_SQL = """
WITH f AS (
  SELECT 'experimentCase' AS field, experimentCase AS value FROM status_documents
  UNION ALL SELECT 'streamPlatform', streamPlatform FROM status_documents),
  c AS (SELECT field, value, count(*) AS n FROM f WHERE value IS NOT NULL GROUP BY 1, 2),
  r AS (SELECT *, CAST(row_number() OVER (PARTITION BY field ORDER BY n DESC, value ASC)
                       AS INTEGER) AS rank FROM c)
SELECT field, value, n, rank FROM r WHERE rank <= 5
"""

MESSAGE_OVERVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, id ASC, message ASC) AS INTEGER) AS rank,
       timestamp, id, streamPlatform AS stream_platform, experimentCase AS experiment_case,
       comment, message
FROM status_documents
ORDER BY timestamp DESC, id ASC, message ASC
LIMIT 500
"""

DASHBOARD_FILTER_SQL = "SELECT * FROM status_documents"

PLATFORM_LATENCY_RANKING_SQL = """
WITH d AS (SELECT experimentCase AS experiment_case, streamPlatform AS platform,
                  processingTimeInMillis AS ms FROM status_documents
           WHERE streamPlatform IS NOT NULL AND experimentCase IS NOT NULL
             AND processingTimeInMillis IS NOT NULL),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY experiment_case, platform ORDER BY ms) AS i,
                       count(*) OVER (PARTITION BY experiment_case, platform) AS cnt FROM d),
     g AS (SELECT experiment_case, platform, any_value(cnt) AS n,
                  quantile_cont(ms, 0.5)::DOUBLE AS median_ms,
                  min(ms) FILTER (WHERE i >= 0.95 * cnt) AS p95_ms
           FROM ranked GROUP BY 1, 2)
SELECT experiment_case, platform, n, median_ms, p95_ms,
       CAST(row_number() OVER (PARTITION BY experiment_case ORDER BY median_ms, platform) AS INTEGER)
         AS rank
FROM g
"""

DOCUMENT_RATE_BY_PLATFORM_SQL = """
SELECT date_trunc('minute', timestamp) AS minute, streamPlatform AS platform, count(*) AS n,
       quantile_cont(processingTimeInMillis, 0.5)::DOUBLE AS median_ms
FROM status_documents GROUP BY 1, 2
"""

EXPERIMENT_CASE_SUMMARY_SQL = """
SELECT experimentCase AS experiment_case, count(*) AS n,
       count(DISTINCT streamPlatform) AS n_platforms,
       quantile_cont(processingTimeInMillis, 0.5)::DOUBLE AS median_ms,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       CASE WHEN count(processingTimeInMillis) > 0
            THEN count(*) FILTER (WHERE processingTimeInMillis < 0)
                 / count(processingTimeInMillis) END AS negative_share
FROM status_documents GROUP BY 1
"""

CURRENT_DOCUMENTS_SQL = """
SELECT id, timestamp, streamPlatform, processingTimeInMillis, experimentCase, comment, message
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, message DESC,
        streamPlatform DESC NULLS LAST, processingTimeInMillis DESC NULLS LAST,
        experimentCase DESC NULLS LAST, comment DESC NULLS LAST) AS r
      FROM status_documents)
WHERE r = 1
"""

SLOWEST_DOCUMENTS_SQL = """
SELECT platform, rank, processing_time_ms, timestamp, id, experiment_case, message FROM (
  SELECT streamPlatform AS platform,
         CAST(row_number() OVER (PARTITION BY streamPlatform ORDER BY processingTimeInMillis DESC,
              timestamp DESC, id ASC, message ASC) AS INTEGER) AS rank,
         processingTimeInMillis AS processing_time_ms, timestamp, id,
         experimentCase AS experiment_case, message
  FROM status_documents
  WHERE streamPlatform IS NOT NULL AND processingTimeInMillis IS NOT NULL)
WHERE rank <= 10
"""

PLATFORM_LATENCY_ODDS_SQL = """
WITH d AS (SELECT experimentCase AS c, streamPlatform AS p, processingTimeInMillis AS ms FROM status_documents
           WHERE experimentCase IS NOT NULL AND streamPlatform IS NOT NULL AND processingTimeInMillis IS NOT NULL),
n AS (SELECT c, p, count(*) AS n FROM d GROUP BY ALL),
pairs AS (SELECT a.c, a.p AS a, b.p AS b, count(*) FILTER (a.ms < b.ms) AS wins, count(*) FILTER (a.ms = b.ms) AS ties
          FROM d a JOIN d b ON a.c = b.c AND a.p < b.p GROUP BY ALL),
t AS (SELECT c, a, b, sum(t * t * t - t) AS tied, count(*) AS n_values
      FROM (SELECT c, a, b, ms, count(*)::DOUBLE AS t FROM pairs JOIN d USING (c) WHERE p IN (a, b) GROUP BY ALL) GROUP BY ALL)
SELECT c AS experiment_case, a AS platform_a, b AS platform_b, na.n AS n_a, nb.n AS n_b, wins AS wins_a, ties,
       (wins + ties / 2) / (na.n * nb.n) AS p_a,
       CASE WHEN n_values > 1 THEN (wins + ties / 2 - na.n * nb.n / 2)
         / sqrt(na.n * nb.n / 12 * (na.n + nb.n + 1 - tied / ((na.n + nb.n) * (na.n + nb.n - 1)))) END AS z
FROM pairs JOIN t USING (c, a, b) JOIN n na USING (c) JOIN n nb USING (c) WHERE na.p = a AND nb.p = b
"""
