"""Publishing quotes and statuses: keyed topic records and shard-stream records.

Quotes and statuses are published keyed by ticker, so a keyed topic keeps each ticker's
records in one partition and in order. Shard streams take a partition key per record:
the ticker, or for a record without one a 10-character key derived from the message
text (stable on replay, unlike a random key).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def keyed_records(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """(key, value) text columns, the layout a topic sink takes."""
    return df.select(key.cast("string").alias("key"), value.cast("string").alias("value"))


def to_kafka(records: DataFrame, servers: str, topic: str, checkpoint: str,
             trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of (key, value) records to a topic (needs the Kafka connector)."""
    return (records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def shard_records(df: DataFrame, ticker: Column, message: Column) -> DataFrame:
    """Records for a shard stream: partition_key and base64 data of the message text."""
    fallback = F.substring(F.sha2(message, 256), 1, 10)
    return df.select(F.coalesce(ticker, fallback).alias("partition_key"),
                     F.base64(F.encode(message, "UTF-8")).alias("data"))


def put_records(records: DataFrame, client_factory: Callable[[], object],
                batch_size: int = 25) -> None:
    """Send shard records from the executors with a caller-supplied client whose
    `put_records(list_of_dicts)` call sends one batch; nothing passes through the
    driver."""
    def send(rows: Iterable[Row]) -> None:
        client = client_factory()
        batch = []
        for r in rows:
            batch.append({"PartitionKey": r.partition_key, "Data": r.data})
            if len(batch) == batch_size:
                client.put_records(batch)
                batch = []
        if batch:
            client.put_records(batch)

    records.foreachPartition(send)


def publish_once(messages: DataFrame, topic: str, key: list[str], by: str | None = None,
                 order: list[str] | None = None) -> None:
    """Add the messages to the topic folder that it does not hold yet, by `key`.

    With `by`, such as a shard, each of its values has a folder of its own, whose files hold
    the messages in the given order.
    """
    def write(rows: DataFrame) -> None:
        writer = rows.write.mode("append").option("compression", "zstd")
        (writer.partitionBy(by) if by else writer).parquet(topic)

    write(messages.limit(0))  # makes the folder, on any file system
    sent = messages.sparkSession.read.schema(messages.schema).parquet(topic).select(*key)
    # A new topic takes the messages as they come, without a shuffle to compare them.
    new = messages if sent.isEmpty() else messages.join(sent, key, "left_anti")
    write(new.repartitionByRange(by, *order).sortWithinPartitions(by, *order) if by else new)
