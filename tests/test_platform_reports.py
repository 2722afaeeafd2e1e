"""Reports on platforms, feed delays, rebuilt documents and bars against plain versions."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from math import ceil
from statistics import median
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from compare import assert_same
from plain_fold import bar_ends, decode_feed, decode_quote, decode_status

from tickerflow.operators import comparison
from tickerflow.plans import document_jobs, feed_jobs, status_jobs

MICROSECOND = timedelta(microseconds=1)
EPOCH = datetime(1970, 1, 1)


def table(folder: str, name: str) -> list[dict]:
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    plain = lambda value: value.astimezone(timezone.utc).replace(tzinfo=None) if isinstance(value, datetime) and value.tzinfo else value
    return [{name: plain(value) for name, value in row.items()} for row in rows]


def nearest(values: list[int], share: float) -> int:
    return sorted(values)[ceil(share * len(values)) - 1]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_odds(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(document_jobs.platform_latency_odds(spark, folder), folder, document_jobs.PLATFORM_LATENCY_ODDS_SQL)


def test_odds_are_carried_over_value_ranges(spark, sf0001):
    docs = document_jobs.documents(spark, sf0001)
    rows = lambda bits: sorted(map(tuple, comparison.latency_odds(docs, bits).drop("z", "p_a").collect()))
    assert rows(3) == rows(16)
    same = spark.createDataFrame([("c", "a", 5), ("c", "b", 5), ("c", "b", 5)], "experimentCase string, streamPlatform string, processingTimeInMillis long")
    assert tuple(comparison.latency_odds(same).first())[3:] == (1, 2, 0, 2, 0.5, None)


def test_feed_delays(spark, odd):
    symbols, seen = defaultdict(list), set()
    for frame in table(odd, "feed_frames"):
        event, _ = decode_feed(frame["payload"])
        if frame["frame_id"] in seen or not event or event["symbol"] is None or event["event"] == "subscribe-status":
            continue
        seen.add(frame["frame_id"])
        known = event["event_ts"] is not None and -62135596800 <= event["event_ts"] <= 253402300799
        symbols[event["symbol"]].append((frame["received_at"] - EPOCH) // MICROSECOND - event["event_ts"] * 10**6 if known else None)
    expected = set()
    for symbol, delays in symbols.items():
        known = [delay for delay in delays if delay is not None]
        spread = (median(known), nearest(known, 0.95), max(known)) if known else (None,) * 3
        expected.add((symbol, len(delays), len(delays) - len(known), *spread, sum(delay < 0 for delay in known)))
    assert set(map(tuple, feed_jobs.feed_latency_by_symbol(spark, odd).collect())) == expected


def test_rebuilt_documents(spark, odd):
    messages = defaultdict(list)
    for row in table(odd, "status_documents"):
        messages[row["message"]].append(row)
    expected = set()
    for message, rows in messages.items():
        status, reason = decode_status(message)
        if reason:
            continue
        fields = (status["platform"], status["processing_time_ms"], status["experiment_case"], status["description"])
        damaged = sum((row["streamPlatform"], row["processingTimeInMillis"], row["experimentCase"], row["comment"]) != fields for row in rows)
        newest = max(row["timestamp"] for row in rows).replace(microsecond=0)
        expected.add((hashlib.sha256(message.encode()).hexdigest(), newest, *fields, message, len(rows), damaged))
    assert set(map(tuple, document_jobs.document_reindex_job(spark, odd).collect())) == expected
    assert any(row[-1] for row in expected)


def test_latency_by_load(spark, sf0001):
    minute = lambda moment: moment.replace(second=0, microsecond=0)
    loads, places = defaultdict(int), set()
    for row in table(sf0001, "quote_records"):
        if decode_quote(row["value"])[0] and (row["partition"], row["offset"]) not in places:
            places.add((row["partition"], row["offset"]))
            loads[minute(row["record_ts"])] += 1
    groups = defaultdict(list)
    for row in table(sf0001, "status_documents"):
        status, reason = decode_status(row["message"])
        if not reason and status["quote_ts"] and row["streamPlatform"] is not None and row["processingTimeInMillis"] is not None:
            moment = minute(status["quote_ts"].replace(tzinfo=ZoneInfo("Europe/Warsaw")).astimezone(timezone.utc).replace(tzinfo=None))
            load = loads.get(moment, 0)
            groups[row["streamPlatform"], 1 << load.bit_length() - 1 if load else 0].append((moment, row["processingTimeInMillis"]))
    expected = set()
    for key, rows in groups.items():
        values = [value for _, value in rows]
        expected.add((*key, len(rows), len({moment for moment, _ in rows}), median(values), nearest(values, 0.95)))
    assert set(map(tuple, document_jobs.latency_by_offered_load(spark, sf0001).collect())) == expected


def test_bar_history(spark, sf0001):
    series, texts = defaultdict(list), set()
    for row in sorted(table(sf0001, "status_records"), key=lambda row: (row["record_ts"], row["partition"], row["offset"])):
        status, reason = decode_status(row["value"])
        if row["value"] in texts or reason or None in (status["ticker"], status["price"], status["quote_ts"]):
            continue
        texts.add(row["value"])
        series[status["platform"], status["ticker"]].append((row, status))
    expected = set()
    for key, bars in series.items():
        ends = bar_ends([(status["quote_ts"] - EPOCH) // timedelta(seconds=1) for _, status in bars])
        for place, ((row, status), end) in enumerate(zip(bars, ends)):
            rank = len(bars) - place
            expected.add((row["partition"], row["offset"], *key, EPOCH + timedelta(seconds=end), status["price"], status["volume"] or 0, rank, rank <= 5))
    assert set(map(tuple, status_jobs.bar_history_per_ticker(spark, sf0001, max_bars=5).collect())) == expected
