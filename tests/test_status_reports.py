"""Status-topic and feed queries against plain-Python decoders on the odd tables."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pandas as pd
import pytest

from plain_fold import decode_feed, decode_status
from tickerflow.plans import feed_jobs, status_jobs


@pytest.fixture(scope="module")
def statuses(odd):
    raw = pd.read_parquet(os.path.join(odd, "status_records.parquet")).drop_duplicates(
        ["partition", "offset"])
    good = {}
    for r in raw.itertuples():
        s, _ = decode_status(r.value)
        if s is not None:
            good[(r.partition, r.offset)] = dict(s, record_ts=r.record_ts, key=r.key, raw=r.value)
    return raw, good


def test_status_landing(spark, odd, statuses):
    raw, good = statuses
    got = {(r.partition, r.offset): r for r in status_jobs.status_history_landing(spark, odd).collect()}
    assert set(got) == set(good)
    for k, s in good.items():
        g = got[k]
        for c in ["ticker", "price", "quote_ts", "max_price", "min_price", "diff_price",
                  "trade_action", "platform", "processing_time_ms", "experiment_case",
                  "description", "raw", "key"]:
            assert getattr(g, c) == s[c], (k, c)
    rejected = status_jobs.status_quarantine(spark, odd).count()
    assert rejected + len(good) == len(raw)


def test_latest_per_platform_and_agreement(spark, odd, statuses):
    _, good = statuses
    last = {}
    counts = defaultdict(int)
    for (p, o), s in good.items():
        if s["ticker"] is None:
            continue
        k = (s["ticker"], s["platform"])
        counts[k] += 1
        pos = (s["record_ts"], p, o)
        if k not in last or pos > last[k][0]:
            last[k] = (pos, s)
    got = {(r.ticker, r.platform): r for r in status_jobs.latest_status_per_platform(spark, odd).collect()}
    assert set(got) == set(last)
    for k, (pos, s) in last.items():
        g = got[k]
        assert (g.partition, g.offset, g.trade_action, g.max_price, g.n_statuses) == \
            (pos[1], pos[2], s["trade_action"], s["max_price"], counts[k])
    agree = {r.ticker: r for r in status_jobs.platform_status_agreement(spark, odd).collect()}
    per_ticker = defaultdict(list)
    for (t, p), (_, s) in last.items():
        if p is not None:
            per_ticker[t].append(s)
    assert set(agree) == set(per_ticker)
    for t, ss in per_ticker.items():
        acts = sorted({s["trade_action"] for s in ss if s["trade_action"] is not None})
        his = [s["max_price"] for s in ss if s["max_price"] is not None]
        spread = (max(his) - min(his)) if his else None
        r = agree[t]
        assert (r.n_platforms, list(r.actions), r.max_price_spread) == (len(ss), acts, spread)


def test_consistency_counts(spark, odd, statuses):
    _, good = statuses
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for s in good.values():
        w = want[s["platform"]]
        w[0] += 1
        p, hi, lo = s["price"], s["max_price"], s["min_price"]
        if None not in (p, hi, lo) and (p > hi or p < lo or lo > hi):
            w[1] += 1
        if s["trade_action"] not in ("BUY", "SELL"):
            w[2] += 1
        if s["processing_time_ms"] is not None and s["processing_time_ms"] < 0:
            w[3] += 1
        if s["ticker"] is None or s["price"] is None:
            w[4] += 1
    got = {r.platform: [r.n, r.n_range, r.n_action, r.n_negative, r.n_missing_quote]
           for r in status_jobs.status_consistency_check(spark, odd).collect()}
    assert got == dict(want)


def test_feed_landing_and_quality(spark, odd):
    frames = pd.read_parquet(os.path.join(odd, "feed_frames.parquet")).drop_duplicates("frame_id")
    got = {r.frame_id: r for r in feed_jobs.feed_event_landing(spark, odd).collect()}
    quality = defaultdict(int)
    kept = 0
    for r in frames.itertuples():
        e, reason = decode_feed(r.payload)
        if e is not None:
            kept += 1
            g = got[r.frame_id]
            assert (g.event, g.symbol, g.currency, g.event_ts, g.price, g.day_volume) == \
                (e["event"], e["symbol"], e["currency"], e["event_ts"], e["price"], e["day_volume"])
        if reason == "not_json":
            outcome, symbol = "not_json", None
        else:
            e = e or {}
            obj = json.loads(r.payload)
            symbol = obj.get("symbol") if isinstance(obj.get("symbol"), str) else None
            if obj.get("event") == "subscribe-status":
                outcome = "control"
            elif reason is None and e.get("symbol") is not None and e.get("price") is not None:
                outcome = "published"
            else:
                outcome = "incomplete"
        quality[(symbol, outcome)] += 1
    assert len(got) == kept
    q = {(r.symbol, r.outcome): r.n_frames for r in feed_jobs.feed_quality_by_symbol(spark, odd).collect()}
    assert q == dict(quality)
