"""The continuous jobs replayed over landed tables, as functions of (spark, folder).

Each function reads its landed table as a stream, drains it with an `availableNow`
trigger into a fresh folder under the cluster's shared folder (`spark.checkpoint.dir`),
and returns the stored result. Rerunning the same stream against the same checkpoint
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerflow.operators import landing, sequence, shards, windows
from tickerflow.operators import statuses as st
from tickerflow.plans import quote_jobs
from tickerflow.schemas import DEFAULT_PLATFORM, PRODUCER_ZONE
from tickerflow.session import new_work_dir
from tickerflow.sources.landed import stream_table
from tickerflow.streaming import extensions, feed_chain, jobs, refold
from tickerflow.streaming.sinks import publish_once


def _drain(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def quote_status_table_job(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM,
                           zone: str = PRODUCER_ZONE) -> DataFrame:
    """Final per-ticker status held by a consumer of the published changelog."""
    work = new_work_dir(spark, "status-table")
    records = stream_table(spark, folder, "quote_records")
    _drain(jobs.run_status_table(records, work, f"{work}/checkpoint", platform=platform, zone=zone))
    return jobs.latest_from_changelog(spark.read.parquet(f"{work}/statuses"))


def kinesis_status_per_quote_job(spark: SparkSession, folder: str,
                                 zone: str = PRODUCER_ZONE) -> DataFrame:
    work = new_work_dir(spark, "shard-status")
    batches = stream_table(spark, folder, "kinesis_batches")
    _drain(jobs.run_shard_status(batches, work, f"{work}/checkpoint", zone=zone))
    return jobs.newest_version(spark, f"{work}/statuses", shards.RECORD_ID)


def feed_ingest_job(spark: SparkSession, folder: str, experiment_case: str | None = None,
                    description: str | None = None, zone: str = PRODUCER_ZONE) -> DataFrame:
    """Quotes published from the vendor feed (the quote topic as written)."""
    work = new_work_dir(spark, "feed-ingest")
    frames = stream_table(spark, folder, "feed_frames")
    _drain(jobs.run_feed_ingest(frames, f"{work}/quotes", f"{work}/quarantine",
                                f"{work}/checkpoint", experiment_case, description, zone))
    return spark.read.parquet(f"{work}/quotes")


def feed_to_documents_job(spark: SparkSession, folder: str, experiment_case: str = "Measurement case 8 [18000 KB/s]",
                          description: str = "Feed replay", zone: str = PRODUCER_ZONE) -> DataFrame:
    """The stored documents after running vendor frames through the whole chain."""
    work = new_work_dir(spark, "feed-chain")
    frames = stream_table(spark, folder, "feed_frames")
    _drain(feed_chain.run_feed_to_documents(frames, work, f"{work}/checkpoint", jobs.AVAILABLE_NOW, experiment_case, description, zone))
    return feed_chain.stored_documents(spark, work)


def _replay_windows(spark: SparkSession, folder: str, purpose: str, size: str,
                    slide: str | None, delay: str, strict: bool,
                    platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """Replay the landed quote topic through the windowed job, then close the last windows:
    the newest version of each, with its message (`key`, `value`)."""
    work = new_work_dir(spark, purpose)
    records = stream_table(spark, folder, "quote_records")
    _drain(jobs.run_window_statuses(records, work, f"{work}/checkpoint", size, slide=slide,
                                    delay=delay, strict=strict, platform=platform))
    refold.close_windows(spark, work, size, delay, jobs.window_statuses(size, slide, platform, PRODUCER_ZONE))
    return refold.current_windows(spark, work)


#: What a window's row holds only for its message.
MESSAGE_FIELDS = ["key", "value", "processing_time_ms", "corrected", *windows.QUOTE_FIELDS]


def tumbling_status_job(spark: SparkSession, folder: str, size: str = "30 seconds",
                        delay: str = "10 seconds", platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """Per ticker and fixed arrival-time window, the status of that window's quotes
    (windows with one quote dropped), emitted when the window closes."""
    return _replay_windows(spark, folder, "tumbling", size, None, delay, False, platform).drop(*MESSAGE_FIELDS)


def sliding_status_job(spark: SparkSession, folder: str, size: str = "10 seconds",
                       slide: str = "1 second", delay: str = "10 seconds") -> DataFrame:
    """Per ticker, statuses over sliding arrival-time windows with strict decoding."""
    return _replay_windows(spark, folder, "sliding", size, slide, delay, strict=True).drop("platform", *MESSAGE_FIELDS)


def window_status_publish_job(spark: SparkSession, folder: str, delay: str = "10 seconds") -> DataFrame:
    """The status topic after publishing each tumbling window without a key and each sliding
    window keyed by its ticker, every window once."""
    topic = f"{new_work_dir(spark, 'window-topic')}/messages"
    for kind, size, slide, platform in [("tumbling", "30 seconds", None, "FLINK"), ("sliding", "10 seconds", "1 second", "SPARK")]:
        found = _replay_windows(spark, folder, kind, size, slide, delay, slide is not None, platform)
        publish_once(found.select("ticker", "window_start", "key", "value"), f"{topic}/kind={kind}", ["ticker", "window_start"])
    return spark.read.parquet(topic).select("kind", "ticker", "window_start", "key", "value")


def search_index_consumer_job(spark: SparkSession, folder: str) -> DataFrame:
    """The search table after consuming the status topic: one document per content id."""
    work = new_work_dir(spark, "search-index")
    records = stream_table(spark, folder, "status_records")
    _drain(jobs.run_search_index(records, f"{work}/index", f"{work}/checkpoint"))
    return jobs.current_index(spark.read.parquet(f"{work}/index"))


def document_store_consumer_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "document-store")
    records = stream_table(spark, folder, "status_records")
    _drain(jobs.run_document_store(records, f"{work}/documents", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/documents")


def kinesis_status_consumer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents from the status records of every shard. The rejects and the position
    reached in each shard are stored beside them."""
    work = new_work_dir(spark, "shard-documents")
    batches = stream_table(spark, folder, "kinesis_batches")
    _drain(jobs.run_shard_documents(batches, f"{work}/documents", f"{work}/quarantine",
                                    f"{work}/positions", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/documents").drop("batch_id")


def live_document_counts(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "live-counts")
    docs = stream_table(spark, folder, "status_documents")
    _drain(jobs.run_live_counts(docs, f"{work}/counts", f"{work}/checkpoint"))
    return jobs.newest_version(spark, f"{work}/counts", ["platform", "experiment_case"])


def streaming_latency_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "minute-medians")
    docs = stream_table(spark, folder, "status_documents")
    _drain(jobs.run_minute_medians(docs, f"{work}/medians", f"{work}/checkpoint"))
    out = jobs.newest_version(spark, f"{work}/medians", ["window_start", "platform"])
    return out.select("window_start", "platform", "n", F.col("median_ms").cast("bigint"))


def custom_keyed_fold(spark: SparkSession, folder: str) -> DataFrame:
    """The example user fold (deepest fall from the high, volume) per ticker, in batch."""
    quotes = quote_jobs.quote_history_landing(spark, folder)
    return extensions.fold_by_key(
        extensions.drawdown_rows(quotes), extensions.drawdown_init,
        extensions.drawdown_update, StructType.fromDDL(extensions.DRAWDOWN_SCHEMA))


def custom_keyed_fold_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The same user fold on the quote topic read as a stream; final state per ticker."""
    work = new_work_dir(spark, "user-fold")
    quotes = landing.quotes_from_records(stream_table(spark, folder, "quote_records"))
    _drain(extensions.run_keyed_fold(
        extensions.drawdown_rows(quotes), extensions.drawdown_init,
        extensions.drawdown_update, StructType.fromDDL(extensions.DRAWDOWN_SCHEMA),
        work, f"{work}/checkpoint", sequence.IDENTITY))
    return jobs.newest_version(spark, f"{work}/states", ["ticker"])


def position_keyed_documents(statuses_stream: DataFrame) -> DataFrame:
    """Example mapping: one flat document per status message, id from its topic position."""
    decoded = jobs.status_messages(statuses_stream)
    docs = st.status_documents(decoded)
    return docs.select(
        F.concat_ws("-", F.col("partition").cast("string"), F.col("offset").cast("string"))
        .alias("doc_id"), "consumed_at", "stream_platform", "processing_time_ms",
        "experiment_case", "comment", "message")


def custom_document_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer job run with a user-supplied mapping and writer (here: the example
    mapping above and a Parquet writer with one folder per micro-batch)."""
    work = new_work_dir(spark, "user-sink")
    records = stream_table(spark, folder, "status_records")

    def writer(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/documents/batch_id={batch_id}")

    _drain(extensions.run_document_consumer(records, position_keyed_documents, writer,
                                            f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/documents").drop("batch_id")


# Cross-check SQL (DuckDB dialect) for the live counts, compared with the streamed result.
LIVE_DOCUMENT_COUNTS_SQL = """
SELECT streamPlatform AS platform, experimentCase AS experiment_case, count(*) AS n,
       sum(processingTimeInMillis)::BIGINT AS sum_ms, min(processingTimeInMillis) AS min_ms,
       max(processingTimeInMillis) AS max_ms, max(timestamp) AS last_ts
FROM status_documents GROUP BY 1, 2
"""
