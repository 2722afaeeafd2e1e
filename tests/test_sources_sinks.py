"""Landed JSON folders and shard-record publishing."""

from __future__ import annotations

import base64
import hashlib
import os

from pyspark.sql import functions as F

from tickerflow.plans import file_jobs
from tickerflow.sources.topics import json_file_records
from tickerflow.streaming import sinks

QUOTE = """{
  "ticker": "%s",
  "type": "Common Stock",
  "exchange": "NASDAQ",
  "price": %s,
  "currency": "USD",
  "volume": 10,
  "timestamp": "2022-02-17 22:12:32",
  "inputMetadataDetails": {"experimentCase": "c", "description": "d"}
}"""


def test_json_folder_replays_in_numeric_order(spark, tmp_path):
    folder = tmp_path / "series_1" / "input"
    folder.mkdir(parents=True)
    # Made-up quote files; stock_10 must come after stock_9, and blank or broken files skip.
    prices = {1: 3, 2: 1, 9: 2, 10: 5}
    for seq, price in prices.items():
        (folder / f"stock_{seq}.json").write_text(QUOTE % ("X", price))
    (folder / "stock_3.json").write_text("   ")
    (folder / "stock_4.json").write_text('{"ticker": "X", "price": ')
    files = json_file_records(spark, str(tmp_path / "series_*" / "input"))
    assert files.count() == 6
    out = file_jobs.replay_statuses(file_jobs.file_quotes(files)).first()
    assert (out.series, out.ticker, out.last_seq, out.n_quotes) == (1, "X", 10, 4)
    assert str(out.diff_price) == "3.0000" and out.trade_action == "SELL"


def test_shard_records_keys_and_batches(spark, tmp_path):
    df = spark.createDataFrame([("A", '{"x":1}'), (None, '{"y":2}')] * 30, "ticker string, m string")
    recs = sinks.shard_records(df, F.col("ticker"), F.col("m"))
    rows = recs.collect()
    assert {r.partition_key for r in rows if r.partition_key != "A"} == {
        hashlib.sha256(b'{"y":2}').hexdigest()[:10]}
    assert base64.b64decode(rows[0].data).decode() == '{"x":1}'
    sent = tmp_path / "sent"
    sent.mkdir()

    class Client:
        """A stand-in shard client that records batch sizes in files."""

        def put_records(self, batch):
            (sent / f"{os.getpid()}-{len(os.listdir(sent))}").write_text(str(len(batch)))

    sinks.put_records(recs.coalesce(1), Client, batch_size=25)
    sizes = sorted(int(p.read_text()) for p in sent.iterdir())
    assert sizes == [10, 25, 25]
