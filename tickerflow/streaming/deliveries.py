"""Landing a topic delivery by delivery, as a consumer read it.

Deliveries overlap, repeat and come late. Each micro-batch of reads is stored under its id
with the records it delivers, and reads that were applied before are left out. So a replayed
batch writes the same folders again, and a read that is given twice counts once.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerflow.operators import landing
from tickerflow.operators.reads import with_reads
from tickerflow.streaming.refold import stored_until

FIELDS = ["arrival_ts", "ticker", "price", "volume", "quote_ts"]


def _covered(records: DataFrame, reads: DataFrame) -> DataFrame:
    """The records within the offsets that the reads span: one range per topic partition,
    which the scan can skip files by."""
    spans = reads.groupBy("partition").agg(F.min("from_offset").alias("lo"), F.max("until_offset").alias("hi")).collect()
    inside = [(F.col("partition") == span.partition) & (F.col("offset") >= span.lo) & (F.col("offset") < span.hi) for span in spans]
    return records.where(reduce(or_, inside, F.lit(False)))


def run_deliveries(records: DataFrame, reads: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep `out`/quotes and `out`/quarantine: what the streamed `reads` deliver of `records`.

    `merged_quotes` gives the quote table; a reject stands in the quarantine once.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.dropDuplicates(["read_id"])
        if batch_id:
            new = new.join(stored_until(spark, f"{out}/reads", batch_id - 1).select("read_id"), "read_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{out}/reads/batch_id={batch_id}")
        new = spark.read.schema(batch.schema).parquet(f"{out}/reads/batch_id={batch_id}")

        covered = _covered(records, new)
        decoded = landing.decode_quote_records(covered)
        rejected = F.col("reason").isNotNull()
        slim = decoded.select("partition", "offset", *FIELDS, "reason", F.when(rejected, F.col("value")).alias("value"))
        delivered = with_reads(slim, new, topic=covered).where("n_reads > 0")
        folder = f"{out}/delivered/batch_id={batch_id}"
        delivered.write.mode("overwrite").parquet(folder)
        delivered = spark.read.schema(delivered.schema).parquet(folder)
        quotes = delivered.where(~rejected).drop("reason", "value")
        quotes.write.mode("overwrite").parquet(f"{out}/quotes/batch_id={batch_id}")
        rejects = delivered.where(rejected).select("partition", "offset", "arrival_ts", "value", "reason")
        if batch_id:
            known = stored_until(spark, f"{out}/quarantine", batch_id - 1).select("partition", "offset")
            rejects = rejects.join(known, ["partition", "offset"], "left_anti")
        rejects.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")

    return reads.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def merged_quotes(spark: SparkSession, out: str) -> DataFrame:
    """Each delivered quote once, with its first read and how many reads delivered it."""
    rows = spark.read.parquet(f"{out}/quotes")
    merged = rows.groupBy("partition", "offset").agg(
        F.any_value(F.struct(*FIELDS)).alias("quote"), F.min("first_read_at").alias("first_read_at"),
        F.sum("n_reads").alias("n_deliveries"))
    return merged.select("partition", "offset", "quote.*", "first_read_at", "n_deliveries")
