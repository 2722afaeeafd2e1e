"""What a consumer has read of a topic, from the offset ranges of its reads.

Reads may overlap, repeat and come late, so a position can be read often or never. Records
and reads meet in blocks of consecutive offsets: each block is one small group, however
long the topic is, and no record is paired with the reads that cover it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

#: Consecutive offsets that form one group.
BLOCK = 1 << 16
NEVER = np.iinfo("i8").max


def earliest_cover(starts: np.ndarray, stops: np.ndarray, times: np.ndarray, size: int) -> np.ndarray:
    """For each place below `size`, the least time of the ranges [start, stop) over it;
    `NEVER` where there is none.

    A range is noted at two places, as two overlapping ranges whose length is a power of
    two. These are then halved, longest first, down to single places.
    """
    levels = np.log2(np.maximum(stops - starts, 1)).astype(int)
    least = np.full((int(levels.max(initial=0)) + 1, size), NEVER)
    np.minimum.at(least, (levels, starts), times)
    np.minimum.at(least, (levels, stops - (1 << levels)), times)
    for level in range(len(least) - 1, 0, -1):
        half = 1 << (level - 1)
        np.minimum(least[level - 1], least[level], out=least[level - 1])
        np.minimum(least[level - 1][half:], least[level][:-half], out=least[level - 1][half:])
    return least[0]


def _in_blocks(reads: DataFrame, records: DataFrame, block: int) -> DataFrame:
    """Reads once for each block they reach into, within the offsets that the topic has."""
    ends = records.groupBy("partition").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    first, last = F.greatest("from_offset", "_lo"), F.least(F.col("until_offset") - 1, F.col("_hi"))
    # One row for each partition of the topic.
    inside = reads.join(F.broadcast(ends), "partition").where(first <= last)
    blocks = F.sequence(F.floor(first / block), F.floor(last / block))
    return inside.select("partition", F.explode(blocks).alias("block"), "read_id", "read_at", "from_offset", "until_offset")


def with_reads(records: DataFrame, reads: DataFrame, block: int = BLOCK, topic: DataFrame | None = None) -> DataFrame:
    """One row per topic position, with `n_reads`, how many reads cover it, and
    `first_read_at`, the earliest of them (null if there is none).

    `records` needs `partition` and `offset`; copies of a position count once. `reads` has
    `read_id`, `partition`, `from_offset`, `until_offset` (itself not read) and `read_at`.
    Records that were decoded come with their `topic`, the messages themselves: its first and
    last offsets are then looked up without decoding a second time.
    """
    schema = StructType([*records.schema, StructField("n_reads", LongType()), StructField("first_read_at", TimestampType())])

    def mark(rows: pa.Table, ranges: pa.Table) -> pa.Table:
        offsets, kept = np.unique(rows["offset"].to_numpy(), return_index=True)
        ranges = ranges.take(pa.array(np.unique(ranges["read_id"].to_numpy(), return_index=True)[1]))
        starts, stops = (np.searchsorted(offsets, ranges[name].to_numpy()) for name in ("from_offset", "until_offset"))
        some = starts < stops
        starts, stops = starts[some], stops[some]
        times = ranges["read_at"].cast(pa.timestamp("us", "UTC")).cast(pa.int64()).to_numpy()[some]
        count = np.bincount(starts, minlength=len(offsets) + 1) - np.bincount(stops, minlength=len(offsets) + 1)
        first = earliest_cover(starts, stops, times, len(offsets))
        found = [pa.array(np.cumsum(count)[:-1]), pa.array(first, mask=first == NEVER).cast(pa.timestamp("us", "UTC"))]
        kept_rows = rows.drop_columns("block").take(pa.array(kept))
        return pa.table([*kept_rows.columns, *found], names=schema.names)

    rows = records.withColumn("block", F.floor(F.col("offset") / block))
    ranges = _in_blocks(reads, records if topic is None else topic, block)
    return rows.groupBy("partition", "block").cogroup(ranges.groupBy("partition", "block")).applyInArrow(mark, schema)


def unread_runs(records: DataFrame, reads: DataFrame, block: int = BLOCK) -> DataFrame:
    """The longest runs of positions that follow each other in a partition and were never read.

    Positions of a run have the same number of read positions before them. That number is
    counted within blocks and carried on from block to block.
    """
    positions = with_reads(records.select("partition", "offset", "record_ts"), reads, block)
    positions = positions.withColumn("block", F.floor(F.col("offset") / block))
    inside = Window.partitionBy("partition", "block").orderBy("offset")
    unread = F.col("n_reads") == 0
    counted = positions.withColumn("before", F.count_if(~unread).over(inside))
    parts = counted.groupBy("partition", "block", "before").agg(
        F.count_if(~unread).alias("n_read"), F.count_if(unread).alias("n_records"),
        *[pick(F.when(unread, F.col(col))).alias(name) for name, pick, col in [
            ("from_offset", F.min, "offset"), ("last_offset", F.max, "offset"),
            ("first_ts", F.min, "record_ts"), ("last_ts", F.max, "record_ts")]])
    earlier = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = parts.groupBy("partition", "block").agg(F.sum("n_read").alias("n_read"))
    blocks = blocks.select("partition", "block", F.coalesce(F.sum("n_read").over(earlier), F.lit(0)).alias("carried"))
    runs = parts.where("n_records > 0").join(blocks, ["partition", "block"])
    return runs.groupBy("partition", (F.col("carried") + F.col("before")).alias("before")).agg(
        F.min("from_offset").alias("from_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("n_records").alias("n_records"), F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts")).drop("before")


def greatest_before(rows: DataFrame, keys: list[str], time: str, value: Column, name: str,
                    order: list[str] | None = None, seconds: int = 600) -> DataFrame:
    """Adds the greatest `value` of a key's earlier rows, in the order of `time`.

    Rows are sorted within spans of so many seconds; only one number per span is carried on,
    so a long history or a single key does not end up in one task.
    """
    order = order or [time]
    rows = rows.withColumn("_span", F.floor(F.unix_seconds(time) / seconds)).withColumn("_value", value)
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy(*keys, "_span").agg(F.max("_value").alias("_most"))
    carried = F.max("_most").over(earlier(Window.partitionBy(*keys).orderBy("_span")))
    spans = spans.select(*keys, "_span", carried.alias("_carried"))
    inner = F.max("_value").over(earlier(Window.partitionBy(*keys, "_span").orderBy(*order)))
    out = rows.withColumn("_inner", inner).join(spans, [*keys, "_span"])
    return out.withColumn(name, F.greatest("_inner", "_carried")).drop("_span", "_value", "_inner", "_carried")


def consumer_lag(records: DataFrame, reads: DataFrame) -> DataFrame:
    """Per partition and minute: how many records the consumer was behind the topic's end,
    and how many reads began before offsets that it had reached already."""
    ends = records.groupBy("partition", F.col("record_ts").alias("at")).agg(F.max("offset").alias("offset"))
    polls = reads.select("partition", F.col("read_at").alias("at"), "read_id", "from_offset", "until_offset")
    # A record of the same moment counts as written before the read.
    events = ends.unionByName(polls, allowMissingColumns=True).withColumn("is_read", F.col("read_id").isNotNull())
    order = ["at", "is_read", "read_id"]
    events = greatest_before(events, ["partition"], "at", F.col("offset"), "head", order)
    polls = events.where("is_read").drop("offset")
    polls = greatest_before(polls, ["partition"], "at", F.col("until_offset"), "reached_before", order)
    reached = F.greatest("reached_before", "until_offset")
    lag = F.greatest(F.coalesce(F.col("head") + 1 - reached, F.lit(0)), F.lit(0))
    polls = polls.select("partition", "at", "read_id", lag.alias("lag"), (F.col("from_offset") < F.col("reached_before")).alias("again"))
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("at") / 60) * 60)
    return polls.groupBy("partition", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("n_reads"), F.count_if("again").alias("n_again"), F.max("lag").alias("max_lag"),
        F.max_by("lag", F.struct("at", "read_id")).alias("last_lag"))


def window_delays(quotes: DataFrame, size: int, delay: int) -> DataFrame:
    """When windows of `size` seconds of arrival time close, if a window closes once a quote
    that arrived `delay` seconds after its end has been read.

    `quotes` has one row per window (`window_start`) and read time (`read_at`), with
    `n_quotes` and the `newest` arrival among them. It is read several times.
    """
    newest = quotes.groupBy("read_at").agg(F.unix_micros(F.max("newest")).alias("newest"))
    fronts = greatest_before(newest, [], "read_at", F.col("newest"), "front")
    micros, wait = size * 1_000_000, delay * 1_000_000
    oldest = quotes.agg(F.unix_micros(F.min("window_start"))).first()[0] or 0
    # Each step forward of the front closes the windows whose end it passes.
    number = lambda front: F.floor((front - wait) / micros)
    passed = F.greatest(number(F.col("front")), F.lit(oldest // micros))
    steps = fronts.select("read_at", F.coalesce(passed, F.lit(oldest // micros)).alias("_from"), number(F.col("newest")).alias("_to")).where("_to > _from")
    ends = steps.select(F.explode(F.sequence(F.col("_from") + 1, F.col("_to"))).alias("_end"), F.col("read_at").alias("closed_at"))
    ends = ends.select(F.timestamp_micros(F.col("_end") * micros).alias("window_end"), "closed_at")
    end = F.timestamp_micros(F.unix_micros("window_start") + micros)
    found = quotes.withColumn("window_end", end).join(ends, "window_end", "left").join(fronts.select("read_at", "front"), "read_at")
    late = F.when(F.col("read_at") > F.col("closed_at"), F.col("n_quotes")).otherwise(0)
    found = found.groupBy("window_start", "window_end", "closed_at").agg(
        F.sum("n_quotes").alias("n_quotes"), F.sum(late).alias("n_late"),
        F.coalesce(F.max(F.greatest(F.col("front") - F.unix_micros("window_end"), F.lit(0))), F.lit(0)).alias("skew_us"))
    emitted = F.when(F.col("n_late") < F.col("n_quotes"), F.col("closed_at"))
    return found.select("window_start", "window_end", "n_quotes", emitted.alias("emitted_at"),
                        (F.unix_micros(emitted) - F.unix_micros("window_end")).alias("close_delay_us"), "n_late", "skew_us")
