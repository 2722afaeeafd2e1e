"""The bar series behind each platform's signals, rebuilt from its published statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import codecs
from tickerflow.operators import sequence

ORDER = ["record_ts", "partition", "offset"]


def bar_history(records: DataFrame, max_bars: int = 400) -> DataFrame:
    """One bar per status of a platform and ticker, with repaired times; `retained` marks the
    newest `max_bars`, which the signal sees after a restart.

    Messages that were sent again count once, at their first position. Statuses without
    ticker, price or quote time have no bar; those without a platform form series of their own.
    """
    decoded = codecs.with_decoded(records, F.col("value"), "status", "status")
    known = decoded.where(F.col("status.reason").isNull()).select(
        *ORDER, F.unhex(F.sha2("value", 256)).alias("text"), "status.platform", "status.ticker",
        "status.price", "status.quote_ts", "status.volume").dropna(subset=["ticker", "price", "quote_ts"])
    fields = F.struct("platform", "ticker", "price", "quote_ts", "volume")
    once = known.groupBy("text").agg(F.min(F.struct(*ORDER)).alias("place"), F.any_value(fields).alias("bar"))
    # A null platform is left out of the text, so it names a series too.
    series = once.select("place.*", "bar.*", F.to_json(F.struct("bar.platform", "bar.ticker")).alias("series"))
    seq = sequence.sequence_quotes(series, "series", ORDER, dedupe=False)
    rank = F.col("total_n") - F.col("n") + 1
    return seq.select("partition", "offset", "platform", "ticker", "bar_end", F.col("price").alias("close"),
                      F.coalesce("volume", F.lit(0).cast("bigint")).alias("volume"), rank.alias("rank"),
                      (rank <= max_bars).alias("retained"))
