"""Queries without cross-check SQL, checked against small brute-force versions in pandas."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import os
import re
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from plain_fold import decode_quote, fold_statuses
from quote_frames import quotes
from tickerflow.operators import landing, windows
from tickerflow.plans import file_jobs, quote_jobs, status_jobs


def strict_text(data):
    try:
        return base64.b64decode(data, validate=True).decode("utf-8")
    except (binascii.Error, UnicodeDecodeError, ValueError):
        return None


def batch_rows(folder):
    b = pd.read_parquet(os.path.join(folder, "kinesis_batches.parquet"))
    rows = []
    for r in b.itertuples():
        for pos, rec in enumerate(r.records):
            rows.append(dict(batch_id=r.batch_id, stream_name=r.stream_name, shard_id=r.shard_id,
                             received_at=r.received_at, position=pos, **rec))
    return b, pd.DataFrame(rows)


def test_file_replay_matches_plain_fold(spark, sf001):
    files = pd.read_parquet(os.path.join(sf001, "quote_files.parquet"))
    by = defaultdict(list)
    for r in files.itertuples():
        series = int(re.search(r"series_([0-9]+)", r.path).group(1))
        seq = int(re.search(r"stock_([0-9]+)\.json$", r.path).group(1))
        q, _ = decode_quote(r.content)
        if q:
            by[(series, q["ticker"])].append((seq, q["price"]))
    want = {}
    for key, items in by.items():
        items.sort()
        st = fold_statuses([p for _, p in items])[-1]
        want[key] = (items[-1][0], st[0], st[1], st[2], st[3], len(items))
    got = {(r.series, r.ticker): (r.last_seq, r.max_price, r.min_price, r.diff_price,
                                  r.trade_action, r.n_quotes)
           for r in file_jobs.json_file_replay_job(spark, sf001).collect()}
    assert got == want


def test_window_statuses_match_plain_fold(spark):
    base = dt.datetime(2026, 3, 27, 12, 0, 0)
    prices = [5, 3, 3, 8, 1, 1, 9, 2, 7, 7, 4, 6, 6, 5]
    df = quotes(spark, [("X", p) for p in prices], step_ms=700)
    got = {r.window_start: r for r in windows.window_statuses(df, "4 seconds").collect()}
    groups = defaultdict(list)
    for i, p in enumerate(prices):
        arrival = base + dt.timedelta(milliseconds=700 * i)
        start = arrival - dt.timedelta(seconds=arrival.second % 4, microseconds=arrival.microsecond)
        groups[start].append(Decimal(p))
    assert set(got) == set(groups)
    for start, ps in groups.items():
        st = fold_statuses(ps)[-1]
        r = got[start]
        assert (r.max_price, r.min_price, r.diff_price, r.trade_action, r.n_quotes) == \
            (st[0], st[1], st[2], st[3], len(ps))


def test_delivery_latency_reads_producer_zone(spark, sf0001):
    got = status_jobs.status_record_latency(spark, sf0001).collect()
    assert got
    for r in got[:50]:
        assert r.delivery_ms is not None
        if r.reported_ms is not None:
            assert r.excess_ms == r.delivery_ms - r.reported_ms


def test_wall_times_in_daylight_saving_gap(spark):
    from pyspark.sql import functions as F
    from tickerflow.operators.statuses import wall_to_instant
    df = spark.createDataFrame([(dt.datetime(2026, 3, 29, 2, 30),), (dt.datetime(2026, 10, 25, 2, 30),)],
                               "w timestamp_ntz")
    got = [r.i for r in df.select(wall_to_instant(F.col("w"), "Europe/Warsaw").alias("i")).collect()]
    # In the spring gap the wall time moves later by the gap; in the autumn overlap the
    # earlier offset (summer time) applies.
    assert got == [dt.datetime(2026, 3, 29, 1, 30), dt.datetime(2026, 10, 25, 0, 30)]


@pytest.mark.parametrize("size,slide", [("1 hour", None), ("2 hours", "1 hour")])
def test_split_windows_equal_whole_windows(spark, sf0001, size, slide):
    q = landing.quotes_from_records(quote_jobs.quote_records(spark, sf0001))
    cols = ["ticker", "window_start", "window_end", "n_quotes", "price", "quote_ts",
            "max_price", "min_price", "diff_price", "trade_action"]
    a = windows.window_statuses(q, size, slide).select(*cols).collect()
    b = windows.window_statuses(q, size, slide, rows_per_chunk=3).select(*cols).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_only_quotes_are_shuffled_for_short_windows(spark, sf0001):
    """A quote lies in ten windows; moving it once for each of them takes ten times the disk."""
    plan = quote_jobs.sliding_status(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and all("_block" in line and "_start" not in line for line in dealt)
