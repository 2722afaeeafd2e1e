"""Merging quotes that a consumer skipped into the statuses it has stored.

A skipped quote takes its own place in its ticker's order, so it changes every status after
it. Only tickers with skipped quotes are folded again; the others keep their stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators import sequence
from tickerflow.operators.status import STATUS_FIELDS


def stored_statuses(quotes: DataFrame) -> DataFrame:
    """The status table a consumer holds after the given quotes: one row per ticker."""
    last = sequence.last_per_key(sequence.sequence_quotes(quotes))
    return last.select("ticker", "price", *STATUS_FIELDS, F.col("total_n").alias("n_quotes"))


def backfill(stored: DataFrame, quotes: DataFrame) -> DataFrame:
    """The status table after merging skipped quotes, which have `n_reads` 0.

    `quotes` holds every quote once. Adds `n_read`, `n_missed`, `action_before` (the stored
    action) and `n_corrected`: the read quotes whose published status was wrong. Applying it
    to its own result gives the same statuses again.
    """
    was_read = F.col("n_reads") > 0
    counts = quotes.groupBy("ticker").agg(F.count_if(was_read).alias("n_read"), F.count_if(~was_read).alias("n_missed"))
    gaps = counts.where("n_missed > 0").select("ticker")
    again = quotes.join(gaps, "ticker", "left_semi")
    fields = ["price", *STATUS_FIELDS]
    full = sequence.sequence_quotes(again)
    renewed = sequence.last_per_key(full).select("ticker", *fields)

    values = F.struct(*STATUS_FIELDS)
    published = sequence.sequence_quotes(again.where(was_read)).select("partition", "offset", values.alias("published"))
    right = full.where(was_read).select("ticker", "partition", "offset", values.alias("right"))
    corrected = (right.join(published, ["partition", "offset"])
                 .groupBy("ticker").agg(F.count_if(F.col("right") != F.col("published")).alias("n_corrected")))

    before = stored.select("ticker", F.struct(*fields).alias("before"))
    out = (counts.join(before, "ticker", "left").join(renewed.select("ticker", F.struct(*fields).alias("after")), "ticker", "left")
           .join(corrected, "ticker", "left").withColumn("now", F.coalesce("after", "before")))
    return out.select("ticker", "n_read", "n_missed", *[F.col(f"now.{name}") for name in fields],
                      F.col("before.trade_action").alias("action_before"),
                      F.coalesce("n_corrected", F.lit(0)).alias("n_corrected"))
