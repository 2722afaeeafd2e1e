"""Quote-topic reports against a pandas brute force over the odd tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from plain_fold import decode_quote, fold_statuses
from tickerflow.plans import quote_jobs


@pytest.fixture(scope="module")
def truth(odd):
    raw = pd.read_parquet(os.path.join(odd, "quote_records.parquet"))
    raw = raw.drop_duplicates(["partition", "offset"]).sort_values(["record_ts", "partition", "offset"])
    rows = []
    for r in raw.itertuples():
        q, _ = decode_quote(r.value)
        if q:
            rows.append(dict(q, partition=r.partition, offset=r.offset, arrival_ts=r.record_ts,
                             nbytes=len(r.value.encode("utf-8"))))
    by = defaultdict(list)
    for q in rows:
        by[q["ticker"]].append(q)
    return rows, by


def test_flips_and_shares(spark, odd, truth):
    _, by = truth
    flips = {(r.partition, r.offset): r for r in quote_jobs.trade_signal_flips(spark, odd).collect()}
    shares = {r.ticker: r for r in quote_jobs.signal_share_by_ticker(spark, odd).collect()}
    n_flips = 0
    for ticker, qs in by.items():
        acts = [s[3] for s in fold_statuses([q["price"] for q in qs])]
        run_start, count = 1, 0
        for i in range(1, len(acts)):
            if acts[i] != acts[i - 1]:
                count += 1
                f = flips[(qs[i]["partition"], qs[i]["offset"])]
                assert (f.from_action, f.to_action, f.quotes_held, f.flip_no) == \
                    (acts[i - 1], acts[i], (i + 1) - run_start, count)
                run_start = i + 1
        n_flips += count
        s = shares[ticker]
        assert (s.n_quotes, s.n_buy, s.n_flips, s.last_action) == \
            (len(qs), acts.count("BUY"), count, acts[-1])
    assert len(flips) == n_flips


def test_out_of_order_and_gaps(spark, odd, truth):
    _, by = truth
    ooo = {r.ticker: r for r in quote_jobs.out_of_order_quotes(spark, odd).collect()}
    gaps = {r.ticker: r for r in quote_jobs.quote_arrival_gaps(spark, odd).collect()}
    for ticker, qs in by.items():
        backward = same = 0
        lag = 0
        for i in range(1, len(qs)):
            hi = max(q["quote_ts"] for q in qs[:i])
            if qs[i]["quote_ts"] < hi:
                backward += 1
                lag = max(lag, int((hi - qs[i]["quote_ts"]).total_seconds()))
            if qs[i]["quote_ts"] == qs[i - 1]["quote_ts"]:
                same += 1
        r = ooo[ticker]
        assert (r.n_quotes, r.n_backward, r.n_same_second, r.max_lag_s) == (len(qs), backward, same, lag)
        g = gaps[ticker]
        if len(qs) == 1:
            assert g.max_gap_us is None
            continue
        deltas = [(qs[i]["arrival_ts"] - qs[i - 1]["arrival_ts"]) // pd.Timedelta(microseconds=1)
                  for i in range(1, len(qs))]
        best = max(deltas)
        end = qs[deltas.index(best) + 1]
        assert (g.max_gap_us, g.gap_end_partition, g.gap_end_offset) == (best, end["partition"], end["offset"])


def test_catalog_rates_and_load(spark, odd, truth):
    rows, by = truth
    cat = {r.ticker: r for r in quote_jobs.instrument_catalog(spark, odd).collect()}
    for ticker, qs in by.items():
        combos = Counter((q["type"], q["exchange"], q["currency"]) for q in qs)
        key = lambda c: (-combos[c], tuple((v is not None, v or "") for v in c))
        best = min(combos, key=key)
        r = cat[ticker]
        assert ((r.type, r.exchange, r.currency), r.n_variants, r.n_quotes) == (best, len(combos), len(qs))
    rate = quote_jobs.quote_rate_by_ticker_hour(spark, odd).toPandas()
    per_hour = Counter(pd.Timestamp(q["arrival_ts"]).floor("h") for q in rows)
    assert rate.n.sum() == len(rows)
    for r in rate.itertuples():
        assert abs(r.share - r.n / per_hour[pd.Timestamp(r.hour_start).tz_localize("UTC")]) < 1e-12
    load = quote_jobs.offered_load_by_case(spark, odd).toPandas()
    assert load.n_bytes.sum() == sum(q["nbytes"] for q in rows)
    assert load.n_quotes.sum() == len(rows)


def test_moving_average_and_recent_bars(spark, odd, truth):
    _, by = truth
    ma = {(r.partition, r.offset): r for r in quote_jobs.moving_average(spark, odd).collect()}
    bars = quote_jobs.recent_bars(spark, odd, 5).collect()
    ranks = {(r.partition, r.offset): r.rank for r in bars}
    for ticker, qs in by.items():
        prices = [q["price"] for q in qs]
        for i, q in enumerate(qs):
            k = min(i + 1, 12)
            gap = sum(prices[i - k + 1:i + 1]) - k * prices[i]
            r = ma[(q["partition"], q["offset"])]
            assert (r.window_n, r.gap) == (k, gap)
        for j, q in enumerate(reversed(qs[-5:])):
            assert ranks[(q["partition"], q["offset"])] == j + 1
    assert len(bars) == sum(min(5, len(qs)) for qs in by.values())
