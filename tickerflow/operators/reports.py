"""Dashboard reports over the document store: counts, shares, medians and top-k lists.

Every report aggregates first (partial aggregation runs before the shuffle, so a hot
platform or case costs one small buffer per task) and ranks afterwards on the small
aggregated table. Top-k selections use `limit` after `orderBy`, which Spark runs as a
distributed take-ordered, or `row_number` per group, which Spark trims per task
before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators import quantiles

_EPOCH_NTZ = "1970-01-01 00:00:00"


def with_median(groups: DataFrame, rows: DataFrame, keys: list[str], value: str,
                name: str = "median_ms", extra: dict | None = None) -> DataFrame:
    """Add the exact median of `value` per group (NULL when the group has no values), and
    any extra rank statistics, computed by `quantiles.exact_median` so that no group's
    values are gathered in one task."""
    med = quantiles.exact_median(rows, keys, value, name, extra).drop("n_values")
    return quantiles.join_null_safe(groups, med, keys, "left")


def top_terms(docs: DataFrame, field: str, k: int = 5, name: str | None = None) -> DataFrame:
    """The k most frequent non-null values of a field, ties by value ascending, with count,
    share of the kept total and rank (1 = most frequent)."""
    name = name or field
    counts = (docs.where(F.col(field).isNotNull()).groupBy(field)
              .agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.desc("n"), F.asc(field)).limit(k)
    # At most k rows from here on.
    w = Window.orderBy(F.desc("n"), F.asc(field))
    total = Window.partitionBy(F.lit(1))
    return top.select(
        F.col(field).alias(name), "n",
        (F.col("n") / F.sum("n").over(total)).alias("share"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def latency_by_platform_case(docs: DataFrame, k_platforms: int = 5, k_cases: int = 5) -> DataFrame:
    kept = docs.where(F.col("streamPlatform").isNotNull() & F.col("experimentCase").isNotNull())
    rows = kept.select(F.col("streamPlatform").alias("platform"),
                       F.col("experimentCase").alias("experiment_case"), "processingTimeInMillis")
    groups = quantiles.exact_median(rows, ["platform", "experiment_case"],
                                    "processingTimeInMillis", "median_ms", count_rows="n")
    # One row per (platform, case) from here on: rank platforms over that small table.
    by_platform = Window.orderBy(F.desc("platform"))
    in_platform = Window.partitionBy("platform").orderBy(F.desc("experiment_case"))
    ranked = groups.select("*", F.dense_rank().over(by_platform).alias("_p"),
                           F.row_number().over(in_platform).alias("_c"))
    return (ranked.where((F.col("_p") <= k_platforms) & (F.col("_c") <= k_cases))
            .select("platform", "experiment_case", "n", "median_ms"))


def wall_bucket(ts: Column, interval_s: int) -> Column:
    """Wall-clock timestamp floored to a multiple of interval counted from 1970-01-01."""
    epoch = F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
    secs = F.timestamp_diff("SECOND", epoch, ts)
    floored = F.floor(secs / F.lit(interval_s)) * F.lit(interval_s)
    return F.timestamp_add("SECOND", floored, epoch)


def latency_time_series(docs: DataFrame, interval_s: int = 3600, k: int = 5) -> DataFrame:
    kept = docs.where(F.col("streamPlatform").isNotNull())
    rows = kept.select(wall_bucket(F.col("timestamp"), interval_s).alias("bucket_start"),
                       F.col("streamPlatform").alias("platform"), "processingTimeInMillis")
    groups = quantiles.exact_median(rows, ["bucket_start", "platform"], "processingTimeInMillis",
                                    "median_ms", count_rows="n").drop("n_values")
    w = Window.partitionBy("bucket_start").orderBy(F.desc("platform"))
    return (groups.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .drop("_r"))


def filter_options(docs: DataFrame, k: int = 5) -> DataFrame:
    parts = []
    for field in ["experimentCase", "streamPlatform"]:
        t = top_terms(docs, field, k, "value")
        parts.append(t.select(F.lit(field).alias("field"), "value", "n", "rank"))
    return parts[0].unionByName(parts[1])


def message_overview(docs: DataFrame, limit: int = 500) -> DataFrame:
    order = [F.desc("timestamp"), F.asc("id"), F.asc("message")]
    newest = docs.orderBy(*order).limit(limit)
    # At most `limit` rows from here on.
    return newest.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "timestamp", "id", F.col("streamPlatform").alias("stream_platform"),
        F.col("experimentCase").alias("experiment_case"), "comment", "message")


def dashboard_filter(docs: DataFrame, cases: list[str] | None = None,
                     platforms: list[str] | None = None, time_from: datetime | None = None,
                     time_to: datetime | None = None) -> DataFrame:
    """Documents in the chosen cases and platforms and the inclusive time range; an empty
    choice or a missing bound does not restrict."""
    cond = F.lit(True)
    if cases:
        cond = cond & F.coalesce(F.col("experimentCase").isin(*cases), F.lit(False))
    if platforms:
        cond = cond & F.coalesce(F.col("streamPlatform").isin(*platforms), F.lit(False))
    if time_from is not None:
        cond = cond & (F.col("timestamp") >= F.lit(time_from).cast("timestamp_ntz"))
    if time_to is not None:
        cond = cond & (F.col("timestamp") <= F.lit(time_to).cast("timestamp_ntz"))
    return docs.where(cond)


def latency_percentiles_approx(docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    kept = docs.where(F.col("streamPlatform").isNotNull() & F.col("experimentCase").isNotNull()
                      & F.col("processingTimeInMillis").isNotNull())
    pct = F.percentile_approx("processingTimeInMillis", [0.5, 0.9, 0.99], accuracy)
    out = kept.groupBy(F.col("streamPlatform").alias("platform"),
                       F.col("experimentCase").alias("experiment_case")).agg(
        F.count(F.lit(1)).alias("n"), pct.alias("_p"))
    return out.select("platform", "experiment_case", "n",
                      F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p90_ms"),
                      F.col("_p")[2].alias("p99_ms"))


def platform_latency_ranking(docs: DataFrame) -> DataFrame:
    kept = docs.where(F.col("streamPlatform").isNotNull() & F.col("experimentCase").isNotNull()
                      & F.col("processingTimeInMillis").isNotNull())
    rows = kept.select(F.col("experimentCase").alias("experiment_case"),
                       F.col("streamPlatform").alias("platform"), "processingTimeInMillis")
    groups = quantiles.exact_median(rows, ["experiment_case", "platform"],
                                    "processingTimeInMillis", "median_ms",
                                    extra={"p95_ms": quantiles.nearest_rank(0.95)},
                                    count_rows="n").drop("n_values")
    w = Window.partitionBy("experiment_case").orderBy(F.asc("median_ms"), F.asc("platform"))
    return groups.withColumn("rank", F.row_number().over(w).cast("int"))


def document_rate_by_platform(docs: DataFrame) -> DataFrame:
    rows = docs.select(wall_bucket(F.col("timestamp"), 60).alias("minute"),
                       F.col("streamPlatform").alias("platform"), "processingTimeInMillis")
    return quantiles.exact_median(rows, ["minute", "platform"], "processingTimeInMillis",
                                  "median_ms", count_rows="n").drop("n_values")


def experiment_case_summary(docs: DataFrame) -> DataFrame:
    lat = F.col("processingTimeInMillis")
    rows = docs.withColumnRenamed("experimentCase", "experiment_case")
    out = rows.groupBy("experiment_case").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("streamPlatform").alias("n_platforms"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(lat < 0).alias("_neg"),
        F.count(lat).alias("_with"),
    )
    share = F.when(F.col("_with") > 0, F.col("_neg") / F.col("_with"))
    out = with_median(out, rows, ["experiment_case"], "processingTimeInMillis")
    return out.select("experiment_case", "n", "n_platforms", "median_ms", "first_ts", "last_ts",
                      share.alias("negative_share"))


def current_documents(docs: DataFrame) -> DataFrame:
    """One row per id: the newest consumed version, ties by the greatest message, then by
    the greatest remaining fields (NULL lowest), so the choice never depends on row order."""
    cols = [c for c in docs.columns if c != "id"]
    rest = [c for c in cols if c not in ("timestamp", "message")]
    newest = F.max_by(F.struct(*cols), F.struct("timestamp", "message", *rest))
    return docs.groupBy("id").agg(newest.alias("_d")).select("id", *[f"_d.{c}" for c in cols])


def slowest_documents(docs: DataFrame, k: int = 10) -> DataFrame:
    kept = docs.where(F.col("streamPlatform").isNotNull()
                      & F.col("processingTimeInMillis").isNotNull())
    w = Window.partitionBy("streamPlatform").orderBy(
        F.desc("processingTimeInMillis"), F.desc("timestamp"), F.asc("id"), F.asc("message"))
    return (kept.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(F.col("streamPlatform").alias("platform"), "rank",
                    F.col("processingTimeInMillis").alias("processing_time_ms"), "timestamp",
                    "id", F.col("experimentCase").alias("experiment_case"), "message"))
