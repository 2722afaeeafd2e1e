"""Streaming jobs equal their batch answers across micro-batch splits and a restart."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickerflow.plans import quote_jobs, stream_jobs
from quote_frames import quotes
from tickerflow.operators import statuses, windows
from tickerflow.sources.landed import LAYOUTS, read_table, stream_table

STATUS_COLS = ["ticker", "price", "volume", "quote_ts", "max_price", "min_price", "diff_price",
               "trade_action", "n_quotes"]


def land_in_pieces(spark, folder, name, order_col, pieces, out, only=None):
    """Write a table as `pieces` Parquet files, split by `order_col` ranges, in order;
    `only` limits the write to some of the pieces (1-based)."""
    df = read_table(spark, folder, name)
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_col)))
    for i in only or range(1, pieces + 1):
        path = os.path.join(out, f"part-{i:03d}")
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)


def stream_of(spark, folder):
    return spark.readStream.schema(LAYOUTS["quote_records"]).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(folder)


@pytest.fixture(scope="module")
def drifted(spark, sf0001, tmp_path_factory):
    """A folder whose topics are landed one file per partition (batches: per shard), newest
    partition first: later files hold records that are older than all read before."""
    folder = tmp_path_factory.mktemp("drifted")
    for name, part in (("quote_records", "partition"), ("status_records", "partition"), ("kinesis_batches", "shard_id")):
        table = read_table(spark, sf0001, name)
        for value in sorted((r[0] for r in table.select(part).distinct().collect()), reverse=True):
            table.where(F.col(part) == value).coalesce(1).write.mode("append").parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(stream_jobs, "stream_table", lambda spark, folder, name: stream_table(spark, folder, name, 1))


def test_window_jobs_take_late_quotes(spark, drifted, one_file_per_batch):
    cols = ["ticker", "window_start", "window_end", "n_quotes", "price", "max_price", "min_price", "diff_price", "trade_action"]
    for size, slide in (("1 hour", None), ("2 hours", "1 hour")):
        job, batch = (stream_jobs.sliding_status_job, quote_jobs.sliding_status) if slide else (stream_jobs.tumbling_status_job, quote_jobs.tumbling_status)
        args = [size, slide] if slide else [size]
        assert rows(job(spark, drifted, *args), cols) == rows(batch(spark, drifted, *args), cols)


def test_user_fold_takes_late_quotes(spark, drifted, one_file_per_batch):
    streamed, batch = stream_jobs.custom_keyed_fold_stream(spark, drifted), stream_jobs.custom_keyed_fold(spark, drifted)
    assert rows(streamed, sorted(batch.columns)) == rows(batch, sorted(batch.columns))
    assert batch.where("total_volume is null or drawdown is null").count() == 0


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_window_status_counts_first_quote(spark):
    df = quotes(spark, [("X", 9), ("X", 5), ("X", 6)])
    got = windows.tumbling_statuses(df, "1 hour").first()
    assert got.max_price == 9 and got.min_price == 5 and got.n_quotes == 3
    single = quotes(spark, [("Y", 3)])
    assert windows.tumbling_statuses(single, "1 hour").count() == 0
    kept = windows.sliding_statuses(single, "10 seconds", "1 second").collect()
    assert len(kept) == 10 and not any(r.has_metadata for r in kept)


def test_feed_ingest_stream_equals_batch(spark, odd):
    from tickerflow.operators import feed
    from tickerflow.plans import feed_jobs
    streamed = stream_jobs.feed_ingest_job(spark, odd, "case", "desc")
    decoded = feed_jobs.decoded_frames(spark, odd)
    batch = feed.feed_quotes(decoded, "case", "desc")
    # Frames without a time are stamped with the clock, which moves between runs.
    timed = decoded.where(F.col("event_ts").isNotNull()).select("frame_id")
    cols = ["frame_id", "ticker", "price", "currency", "volume", "quote_ts", "value"]
    assert rows(streamed.join(timed, "frame_id"), cols) == rows(batch.join(timed, "frame_id"), cols)
    assert streamed.count() == batch.count()


def test_document_store_keeps_repeats_and_positions(spark, odd):
    docs = stream_jobs.document_store_consumer_job(spark, odd)
    good, _ = statuses.land_statuses(statuses.distinct_positions(
        read_table(spark, odd, "status_records")))
    assert docs.count() == good.count()
    assert docs.select("doc_id").distinct().count() == docs.count()


def test_streaming_minute_median_within_rank_bound(spark, odd):
    import math
    got = stream_jobs.streaming_latency_median_approx(spark, odd).collect()
    docs = read_table(spark, odd, "status_documents").toPandas()
    docs = docs.dropna(subset=["streamPlatform", "processingTimeInMillis"])
    docs["w"] = docs.timestamp.dt.floor("min")
    groups = {k: sorted(g.processingTimeInMillis) for k, g in docs.groupby(["w", "streamPlatform"])}
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.window_start, r.platform)]
        n = len(values)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_ms]
        assert r.n == n and any(abs(k - target) <= 0.01 * n for k in ranks)


def test_replayed_windows_equal_batch(spark, sf001):
    cols = ["ticker", "window_start", "window_end", "n_quotes", "price", "quote_ts",
            "max_price", "min_price", "diff_price", "trade_action"]
    streamed = stream_jobs.tumbling_status_job(spark, sf001, "1 hour")
    assert rows(streamed, cols) == rows(quote_jobs.tumbling_status(spark, sf001, "1 hour"), cols)
    streamed = stream_jobs.sliding_status_job(spark, sf001, "2 hours", "1 hour")
    batch = quote_jobs.sliding_status(spark, sf001, "2 hours", "1 hour")
    assert rows(streamed, cols + ["has_metadata"]) == rows(batch, cols + ["has_metadata"])
