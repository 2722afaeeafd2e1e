"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame) -> DataFrame:
    """Each node `a` with `low`, the smallest of itself and its neighbours `b`, per link."""
    lows = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(lows, "a").withColumn("low", F.least("a", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, its smallest reachable node, for links (`a`, `b`) of longs.

    Large stars tie each larger neighbour to the smallest one, small stars each smaller;
    in turns they leave one star per component after a logarithmic number of rounds. Only
    a row count and a checksum reach the driver. The smallest node itself has no row.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select("b", "a"))
        large = _star(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _star(large)
        ties = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = ties.filter("a <> b").distinct().checkpoint()
