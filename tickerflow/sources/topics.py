"""Broker topics and landing folders as DataFrames with the landed-record layout.

`kafka_records` reads a topic with Spark's Kafka source and shapes it like the landed
tables (partition, offset, record_ts, key, value), so every decoder and job runs on it
unchanged. It needs the Kafka connector on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_records(spark: SparkSession, servers: str, topic: str, streaming: bool = True,
                  starting_offsets: str = "latest",
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Records of a topic: partition, offset, broker time as record_ts, key and value as
    text. New quote consumers start from the latest offset."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        F.col("partition").cast("int").alias("partition"), F.col("offset"),
        F.col("timestamp").alias("record_ts"), F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))


def json_file_records(spark: SparkSession, path: str, streaming: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of landed JSON files, one record per file (possibly spread over many
    lines): path, modified_at, content. Blank or broken files are kept here and rejected
    by the decoders."""
    if streaming:
        reader = spark.readStream.format("text").option("wholetext", True)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        raw = reader.load(path)
    else:
        raw = spark.read.text(path, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("path"),
                      F.col("_metadata.file_modification_time").alias("modified_at"),
                      F.col("value").alias("content"))
