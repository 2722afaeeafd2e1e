"""Replay of landed one-quote JSON files, as a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions import codecs
from tickerflow.operators import sequence
from tickerflow.sources.landed import read_table

SERIES_RE = r"series_([0-9]+)"
SEQ_RE = r"stock_([0-9]+)\.json$"


def file_quotes(files: DataFrame) -> DataFrame:
    """Usable quotes from landed files, with the series and the numeric file sequence."""
    rows = codecs.with_decoded(files, F.col("content"), "quote", "_q").select(
        F.regexp_extract("path", SERIES_RE, 1).try_cast("bigint").alias("series"),
        F.regexp_extract("path", SEQ_RE, 1).try_cast("bigint").alias("seq"), "_q")
    rows = rows.where(F.col("_q.reason").isNull() & F.col("series").isNotNull()
                      & F.col("seq").isNotNull())
    return rows.select("series", "seq", *[F.col("_q")[c].alias(c) for c in [
        "ticker", "type", "exchange", "price", "currency", "volume", "quote_ts",
        "experiment_case", "description"]])


def replay_statuses(quotes: DataFrame) -> DataFrame:
    """Each (series, ticker)'s final status when files are fed in numeric order per series."""
    seq = sequence.sequence_quotes(quotes, ["series", "ticker"], ["seq"], dedupe=False)
    last = sequence.last_per_key(seq)
    return last.select("series", "ticker", F.col("seq").alias("last_seq"), "price", "quote_ts",
                       "max_price", "min_price", "diff_price", "trade_action",
                       F.col("total_n").alias("n_quotes"))


def json_file_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    return replay_statuses(file_quotes(read_table(spark, folder, "quote_files")))
