"""Readers for landed tables: topic records, documents, feed frames, shard batches, files.

Every reader applies a fixed schema, so nothing is inferred from the data and a
missing column fails fast instead of silently reading as something else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickerflow import schemas

KINESIS_RECORD = StructType([
    StructField("sequence_number", StringType()),
    StructField("partition_key", StringType()),
    StructField("approximate_arrival", TimestampType()),
    StructField("data", StringType()),
])

KINESIS_BATCH = StructType([
    StructField("batch_id", LongType()),
    StructField("stream_name", StringType()),
    StructField("shard_id", StringType()),
    StructField("received_at", TimestampType()),
    StructField("records", ArrayType(KINESIS_RECORD)),
])

LAYOUTS = {
    "quote_records": schemas.TOPIC_RECORD,
    "status_records": schemas.TOPIC_RECORD,
    "status_documents": schemas.DOCUMENT,
    "feed_frames": schemas.FEED_FRAME,
    "kinesis_batches": KINESIS_BATCH,
    "quote_files": schemas.QUOTE_FILE,
    "topic_reads": schemas.TOPIC_READ,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table `<folder>/<name>.parquet` with its fixed layout.

    Message tables carry JSON text whose decoding is CPU-bound. When the scan yields
    fewer splits than the cluster has cores (a few large files), rows are spread
    round-robin first so every core decodes; a large table with many splits is read
    as it is.
    """
    df = spark.read.schema(LAYOUTS[name]).parquet(table_path(folder, name))
    if name in SPREAD_TABLES:
        df = spread(df)
    return df


SPREAD_TABLES = {"quote_records", "status_records", "feed_frames", "kinesis_batches",
                 "quote_files"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the scan has fewer splits."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (such as Spark Connect) read the table as it is.
        return df
    if splits < cores:
        return df.repartition(cores)
    return df


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the same table as a stream of landed Parquet files.

    A table landed as a single file arrives as one split per micro-batch; message tables
    are then spread round-robin so every core decodes.
    """
    reader = spark.readStream.schema(LAYOUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    single_file = os.path.isfile(path)
    if single_file:
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    df = reader.parquet(path)
    if single_file and name in SPREAD_TABLES:
        try:
            cores = spark.sparkContext.defaultParallelism
        except Exception:
            return df
        df = df.repartition(cores)
    return df
