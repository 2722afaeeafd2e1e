"""Messages are decoded once per query, however many of its figures read them."""

from __future__ import annotations

import re

import pytest

from tickerflow.operators import reads
from tickerflow.plans import document_jobs, feed_jobs, quote_jobs, read_jobs, stream_jobs
from tickerflow.streaming import deliveries


def decodes(spark, query, folder: str) -> int:
    """How many times the query's plan decodes messages; a reused shuffle counts once."""
    return plan_of(spark, query(spark, folder)).count("CollectMetrics decode_")


def plan_of(spark, rows) -> str:
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return rows.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("query,expected", [
    (document_jobs.latency_by_offered_load, 2),  # quotes and documents
    (feed_jobs.feed_latency_by_symbol, 1),
    (quote_jobs.quote_rate_by_ticker_hour, 1),
])
def test_messages_are_decoded_once(spark, sf0001, query, expected):
    # Without broadcasts, as for large tables.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert decodes(spark, query, sf0001) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_only_split_tickers_are_read_for_the_carry_table(spark, sf0001):
    assert re.search(r"Filter \(?_split#", plan_of(spark, quote_jobs.ticker_status(spark, sf0001)))


def test_status_reports_decode_only_the_fields_they_use(spark, sf0001):
    plan = plan_of(spark, quote_jobs.signal_share_by_ticker(spark, sf0001))
    assert "_q_price#" in plan and "_q_exchange#" not in plan


@pytest.mark.parametrize("module,job", [
    (reads, read_jobs.missed_quote_backfill_job),
    (reads, read_jobs.window_close_latency),
    (deliveries, read_jobs.redelivered_quote_landing_job),
])
def test_quotes_are_decoded_once_to_meet_their_reads(spark, sf0001, monkeypatch, module, job):
    """The offsets that bound the reads come from the messages as they are."""
    plans, mark = [], reads.with_reads

    def marked(*args, **kw):
        rows = mark(*args, **kw)
        plans.append(plan_of(spark, rows))
        return rows

    monkeypatch.setattr(module, "with_reads", marked)
    job(spark, sf0001)
    assert [plan.count("CollectMetrics decode_") for plan in plans] == [1]


def test_last_quotes_are_found_without_comparing_all(spark, sf0001):
    assert "max_by" not in plan_of(spark, quote_jobs.ticker_status(spark, sf0001))


def test_backtest_folds_the_quotes_once(spark, sf0001):
    """Besides the carry table, just one step reads the shuffled quotes."""
    assert plan_of(spark, quote_jobs.signal_backtest(spark, sf0001)).count("ReusedExchange") == 1


def test_tumbling_windows_sort_their_quotes_once(spark, sf0001):
    assert plan_of(spark, quote_jobs.tumbling_status(spark, sf0001)).count(" Sort [") == 1


def test_tickers_in_plain_letters_are_counted_without_parsing(spark):
    # Made-up messages: plain, with spaces, escaped, without a ticker, broken.
    texts = ['{"ticker":"AB","price":1}', '{"price":1, "ticker" : "C D"}', r'{"ticker":"A\u0042"}', '{"price":1}', '{"ticker":']
    records = spark.createDataFrame([(text,) for text in texts], "value string").selectExpr("value", "timestamp_seconds(0) as record_ts")
    sizing = quote_jobs.record_sizing(records)
    assert [row.ticker for row in sizing.collect()] == ["AB", "C D", "AB", None, None]
    assert "regexp_extract" in plan_of(spark, sizing)


def test_status_table_stores_only_what_it_publishes(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_jobs, "new_work_dir", lambda spark, purpose: str(tmp_path))
    table = stream_jobs.quote_status_table_job(spark, sf0001)
    assert not {"sma", "gap", "bar_end", "prev_action"} & set(spark.read.parquet(f"{tmp_path}/folded").columns)
    last = spark.read.parquet(f"{tmp_path}/statuses").where("is_last")
    assert last.count() == table.count() == quote_jobs.ticker_status(spark, sf0001).count()
