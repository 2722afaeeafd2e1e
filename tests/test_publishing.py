"""Published messages decode back to the rows they were made of, and are sent once."""

from __future__ import annotations

import base64
import hashlib
import os
from datetime import timedelta
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
from compare import assert_same
from plain_fold import  decode_status
from pyspark.sql import functions as F

from tickerflow.operators import sequence
from tickerflow.plans import quote_jobs, stream_jobs
from tickerflow.sources.landed import read_table
from tickerflow.streaming.sinks import publish_once


def test_window_messages_hold_the_window_status(spark, sf0001):
    messages = {(row.kind, row.ticker, row.window_start): row for row in stream_jobs.window_status_publish_job(spark, sf0001).collect()}
    tumbling, sliding = quote_jobs.tumbling_status(spark, sf0001).collect(), quote_jobs.sliding_status(spark, sf0001).collect()
    assert len(messages) == len(tumbling) + len(sliding)
    for kind, platform, rows in (("tumbling", "FLINK", tumbling), ("sliding", "SPARK", sliding)):
        for row in rows:
            message = messages[kind, row.ticker, row.window_start]
            status, reason = decode_status(message.value)
            assert reason is None and message.key == (row.ticker if kind == "sliding" else None)
            assert [status[name] for name in ("ticker", "price", "quote_ts", "max_price", "min_price", "diff_price", "trade_action")] == [
                row.ticker, row.price, row.quote_ts, row.max_price, row.min_price, row.diff_price, row.trade_action]
            assert status["exchange"] and status["experiment_case"]
            if row.n_quotes == 1:
                assert status["platform"] is None and message.value.endswith('"resultMetadataDetails":null}')
            else:
                quoted = row.quote_ts.replace(tzinfo=ZoneInfo("Europe/Warsaw")).astimezone(ZoneInfo("UTC")).replace(tzinfo=None)
                assert (status["platform"], status["processing_time_ms"]) == (platform, (row.window_end - quoted) // timedelta(milliseconds=1))


def test_messages_are_published_once(spark, tmp_path):
    rows = spark.range(10).select("id", (F.col("id") % 3).alias("shard"))
    for part in (rows.where("id < 6"), rows, rows):
        publish_once(part, f"{tmp_path}/topic", ["id"], by="shard", order=["id"])
    assert sorted(row.id for row in spark.read.parquet(f"{tmp_path}/topic").collect()) == list(range(10))


def test_bar_ends_do_not_depend_on_chunks(spark, sf0001):
    seq = quote_jobs.sequenced(spark, sf0001)
    split = quote_jobs.sequenced(spark, sf0001, rows_per_chunk=5)
    columns = ["partition", "offset", "bar_end", *sequence.ORDER[:1]]
    assert sorted(map(tuple, seq.select(columns).collect())) == sorted(map(tuple, split.select(columns).collect()))
