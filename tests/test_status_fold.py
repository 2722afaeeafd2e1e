"""The ordered status engine against the fixture series and an independent plain fold."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plain_fold import bar_ends, fold_statuses
from quote_frames import quotes
from tickerflow.operators import sequence

# Two short price series with fixed expected values: the final status of each ticker.
# Format: (ticker, price) in feed order, then ticker -> (max, min,
# diff, action).
SERIES_1 = [
    ("USD/JPY", "114.8490"), ("USD/JPY", "115.0100"), ("IXIC", "13532.4590"),
    ("USD/JPY", "114.9459"), ("IXIC", "13558.3490"), ("IXIC", "13545.5690"),
    ("IXIC", "13611.5490"), ("USD/JPY", "115.0039"), ("USD/JPY", "114.0230"),
    ("IXIC", "13599.1590"), ("USD/JPY", "114.8290"), ("IXIC", "13688.2490"),
    ("USD/JPY", "115.2300"), ("IXIC", "13575.2690"), ("IXIC", "13418.7890"),
]
FINAL_1 = {
    "USD/JPY": ("115.2300", "114.0230", "0.4010", "SELL"),
    "IXIC": ("13688.2490", "13418.7890", "-156.4800", "BUY"),
}
SERIES_2 = [
    ("AAPL", "165.7820"), ("EUR/USD", "1.1092"), ("AAPL", "165.7600"), ("BTC/USD", "43993.0000"),
    ("BTC/USD", "44002.0000"), ("AAPL", "166.3200"), ("EUR/USD", "1.1099"),
    ("AAPL", "166.5600"), ("EUR/USD", "1.1092"), ("BTC/USD", "43909.0000"),
]
FINAL_2 = {
    "AAPL": ("166.5600", "165.7600", "0.2400", "SELL"),
    "EUR/USD": ("1.1099", "1.1092", "-0.0007", "BUY"),
    "BTC/USD": ("44002.0000", "43909.0000", "-93.0000", "BUY"),
}


# Single-ticker analysis cases: prices in order -> (max, min, diff, action).
ANALYSIS = [
    (["110.3"], ("110.3", "110.3", "0", "SELL")),
    (["110.3", "125.3"], ("125.3", "110.3", "15", "SELL")),
    (["100", "120", "130", "150", "160", "162", "169"], ("169", "100", "7", "SELL")),
    (["180", "178", "172", "167", "160", "158", "155"], ("180", "155", "-3", "BUY")),
]


def actions(spark, prices, **kw):
    seq = sequence.sequence_quotes(quotes(spark, [("X", p) for p in prices]), **kw)
    return [r.trade_action for r in seq.orderBy("n").collect()]


def test_tie_keeps_previous_action(spark):
    assert actions(spark, [3, 1, 2]) == ["SELL", "BUY", "BUY"]
    assert actions(spark, [1, 3, 2]) == ["SELL", "SELL", "SELL"]


def test_average_rolls_over(spark):
    prices = [1000] + [10] * 11 + [11]
    seq = sequence.sequence_quotes(quotes(spark, [("X", p) for p in prices]))
    rows = seq.orderBy("n").collect()
    assert rows[11].trade_action == "BUY"
    assert rows[12].trade_action == "SELL"
    assert rows[12].max_price == Decimal("1000.0000")


def test_long_run_of_ties_keeps_buy(spark):
    assert actions(spark, [2] + [1] * 20)[-1] == "BUY"
    assert actions(spark, [2] + [1] * 20, rows_per_chunk=3)[-1] == "BUY"


def test_identical_copies_count_once(spark):
    df = quotes(spark, [("X", 5), ("X", 7), ("X", 6)])
    doubled = df.unionByName(df.where("offset = 1"))
    seq = sequence.sequence_quotes(doubled)
    assert seq.count() == 3
    assert [r.n for r in seq.orderBy("n").collect()] == [1, 2, 3]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    series=st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(1, 4),
                              st.integers(0, 30)), min_size=1, max_size=60),
    rows_per_chunk=st.sampled_from([1, 2, 5, 1_000_000]),
)
def test_matches_plain_fold(spark, series, rows_per_chunk):
    base = dt.datetime(2026, 3, 27, 0, 0, 0)
    rows = [(t, p, base + dt.timedelta(seconds=s)) for t, p, s in series]
    seq = sequence.sequence_quotes(quotes(spark, rows), rows_per_chunk=rows_per_chunk)
    got = {}
    for r in seq.orderBy("ticker", "n").collect():
        got.setdefault(r.ticker, []).append(
            (r.max_price, r.min_price, r.diff_price, r.trade_action,
             int((r.bar_end.replace(tzinfo=None) - dt.datetime(1970, 1, 1)).total_seconds())))
    for ticker in got:
        mine = [(Decimal(p), int((q - dt.datetime(1970, 1, 1)).total_seconds()))
                for t, p, q in rows if t == ticker]
        statuses = fold_statuses([p for p, _ in mine])
        ends = bar_ends([s for _, s in mine])
        want = [(s[0], s[1], s[2], s[3], e) for s, e in zip(statuses, ends)]
        assert [tuple(x) for x in got[ticker]] == want
