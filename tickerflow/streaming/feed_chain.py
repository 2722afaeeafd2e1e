"""From vendor feed frames to quotes, statuses and documents in one job.

Each micro-batch writes its rejects, quotes and statuses to folders named by its id, and a
commit last. Readers go by the commits, so they see all outputs of a batch or none, and a
replayed batch writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerflow.functions import codecs, ids
from tickerflow.operators import feed
from tickerflow.operators.statuses import wall_to_instant
from tickerflow.schemas import DEFAULT_PLATFORM, PRODUCER_ZONE
from tickerflow.streaming import refold

ORDER = ["received_at", "frame_id"]


def documents_of(seq: DataFrame, zone: str, platform: str) -> DataFrame:
    """The document of each quote's status: its message, keyed by ticker on the status topic,
    and the fields that the stores index."""
    delay = F.unix_micros("received_at") - F.unix_micros(wall_to_instant(F.col("quote_ts"), zone))
    seq = seq.withColumns({"stream_platform": F.lit(platform), "processing_time_ms": F.floor(delay / 1000)})
    message = codecs.status_json(codecs.quote_wire(*map(F.col, codecs.QUOTE_COLUMNS)), F.col("max_price"), F.col("min_price"), F.col("diff_price"),
                                 F.col("trade_action"), F.col("stream_platform"), F.col("processing_time_ms"))
    return seq.withColumn("message", message).select(
        "frame_id", ids.sha256_id(F.col("message")).alias("id"), "ticker", "price", "max_price", "min_price", "diff_price",
        "trade_action", "stream_platform", "processing_time_ms", "experiment_case", F.col("description").alias("comment"), "message")


def run_feed_to_documents(frames: DataFrame, out: str, checkpoint: str, trigger: dict, experiment_case: str, description: str,
                          zone: str = PRODUCER_ZONE, platform: str = DEFAULT_PLATFORM) -> StreamingQuery:
    """Keep `out`/quotes, `out`/statuses and `out`/quarantine for the streamed frames. Frames
    that come late change the statuses of their ticker after them."""
    fold = refold.status_folder(out, ORDER, ["frame_id"], lambda seq: documents_of(seq, zone, platform))

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = refold.store(feed.decode_frames(batch), f"{out}/frames", batch_id)
        refold.store(feed.feed_rejects(decoded), f"{out}/quarantine", batch_id)
        # A frame without a time is a quote of the moment it was received.
        fold(feed.feed_quotes(decoded, experiment_case, description, zone, F.col("received_at"), keep=["received_at"]), batch_id)
        refold.store(batch.sparkSession.range(1).select(F.current_timestamp().alias("committed_at")), f"{out}/commits", batch_id)

    return frames.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def stored_documents(spark: SparkSession, out: str) -> DataFrame:
    """The newest document of each frame, of committed batches."""
    last = spark.read.parquet(f"{out}/commits").agg(F.max("batch_id")).first()[0]
    rows = spark.read.parquet(f"{out}/statuses").where(F.col("batch_id") <= last)
    fields = [name for name in rows.columns if name not in ("frame_id", "batch_id")]
    newest = rows.groupBy("frame_id").agg(F.max_by(F.struct(*fields), "batch_id").alias("document"))
    return newest.select("frame_id", "document.*")
