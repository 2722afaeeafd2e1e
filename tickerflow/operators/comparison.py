"""Comparisons of stream platforms by latency: by offered load, and pair by pair."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions import codecs
from tickerflow.operators.quantiles import exact_median, nearest_rank
from tickerflow.operators.statuses import wall_to_instant

_OBSERVATION_IDS = itertools.count()


def _minute(instant):
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 60) * 60)


def latency_by_load(quotes: DataFrame, docs: DataFrame, zone: str) -> DataFrame:
    """Latency per platform and load, the number of quotes that arrived in the minute of a
    document's quote, in steps of powers of two (`load_from`; 0 without quotes)."""
    loads = quotes.groupBy(_minute(F.col("arrival_ts")).alias("minute")).agg(F.count(F.lit(1)).alias("load"))
    known = docs.where("streamPlatform is not null and processingTimeInMillis is not null")
    decoded = codecs.with_decoded(known, F.col("message"), "status", "status")
    timed = decoded.where(F.col("status.reason").isNull() & F.col("status.quote_ts").isNotNull()).select(
        F.col("streamPlatform").alias("platform"), F.col("processingTimeInMillis").alias("latency"),
        _minute(wall_to_instant(F.col("status.quote_ts"), zone)).alias("minute"))
    # This metric reads every column, so that the figures below cannot ask for different ones:
    # the messages are decoded and shuffled once for all of them.
    timed = timed.repartition("minute").observe(f"timed_documents_{next(_OBSERVATION_IDS)}", F.max(F.struct("*")).alias("greatest"))
    # The length of a number's binary form gives the greatest power of two within it.
    step = F.when(F.col("load").isNull(), F.lit(0)).otherwise(F.expr("shiftleft(1L, length(bin(load)) - 1)"))
    rows = timed.join(loads, "minute", "left").withColumn("load_from", step)
    keys = ["platform", "load_from"]
    minutes = rows.groupBy(*keys, "minute").count().groupBy(*keys).agg(F.count(F.lit(1)).alias("n_minutes"))
    spread = exact_median(rows, keys, "latency", "median_ms", {"p95_ms": nearest_rank(0.95)})
    return spread.join(minutes, keys).select(*keys, F.col("n_values").alias("n_documents"), "n_minutes", "median_ms", "p95_ms")


def latency_odds(docs: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """For each case and pair of platforms: in how many pairs of their latencies the first
    is lower, or equal, and the rank-sum test's z value.

    Latencies are counted per value first. For each pair of platforms, running counts over
    the values then stand for all pairs of documents; they are carried from one range of
    values to the next, so no pair needs to fit into one task.
    """
    rows = docs.select(F.col("experimentCase").alias("experiment_case"), F.col("streamPlatform").alias("platform"),
                       F.col("processingTimeInMillis").alias("value")).dropna()
    counts = rows.groupBy("experiment_case", "platform", "value").agg(F.count(F.lit(1)).alias("n"))
    present = counts.groupBy("experiment_case").agg(F.collect_set("platform").alias("platforms"))
    sides = counts.join(present, "experiment_case").select("*", F.explode("platforms").alias("other")).where("platform != other")
    pair = ["experiment_case", "platform_a", "platform_b"]
    first = F.col("platform") < F.col("other")
    sides = sides.select("experiment_case", F.least("platform", "other").alias("platform_a"), F.greatest("platform", "other").alias("platform_b"),
                         "value", F.when(first, F.col("n")).otherwise(0).alias("a"), F.when(first, 0).otherwise(F.col("n")).alias("b"))
    values = sides.groupBy(*pair, "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    values = values.withColumn("range", F.shiftright("value", bucket_bits))

    until = Window.partitionBy(*pair, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*pair).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy(*pair, "range").agg(F.sum("b").alias("in_range"))
    ranges = ranges.select(*pair, "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("below"))
    values = values.withColumn("upto", F.sum("b").over(until)).join(ranges, [*pair, "range"])
    tied = (F.col("a") + F.col("b")).cast("double")
    sums = values.groupBy(*pair).agg(
        F.sum("a").alias("n_a"), F.sum("b").alias("n_b"), F.sum(F.col("a") * F.col("b")).alias("ties"),
        # Latencies of b that are not above those of a, so not beaten by them.
        F.sum(F.col("a") * (F.col("below") + F.col("upto"))).alias("unbeaten"),
        F.sum(tied * tied * tied - tied).alias("tie_term"), F.count(F.lit(1)).alias("n_values"))
    n_a, n_b = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    wins = F.col("n_a") * F.col("n_b") - F.col("unbeaten")
    score, n = wins + F.col("ties") / 2, n_a + n_b
    variance = n_a * n_b / 12 * (n + 1 - F.col("tie_term") / (n * (n - 1)))
    return sums.select(*pair, "n_a", "n_b", wins.alias("wins_a"), "ties", (score / (n_a * n_b)).alias("p_a"),
                       F.when(F.col("n_values") > 1, (score - n_a * n_b / 2) / F.sqrt(variance)).alias("z"))
