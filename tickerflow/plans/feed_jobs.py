"""Queries over landed vendor feed frames, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import feed
from tickerflow.sources.landed import read_table


def decoded_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Each frame id once (redelivered frames are identical copies), decoded."""
    frames = read_table(spark, folder, "feed_frames").dropDuplicates(["frame_id"])
    return feed.decode_frames(frames)


def feed_event_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Typed feed events, control events and heartbeats included."""
    return feed.feed_events(decoded_frames(spark, folder))


def feed_event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_rejects(decoded_frames(spark, folder))


def feed_quality_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_quality(decoded_frames(spark, folder))


def feed_latency_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """How long after the vendor's event time the frames of each symbol arrived."""
    return feed.latency_by_symbol(read_table(spark, folder, "feed_frames"))
