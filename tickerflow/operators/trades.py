"""What prices and signals of a ticker amount to: trades that follow the signal, and candles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators import sequence
from tickerflow.operators.reports import wall_bucket
from tickerflow.schemas import BUY, SELL


def backtest(seq: DataFrame) -> DataFrame:
    """Per ticker, the result of buying one unit whenever the signal turns to BUY and selling
    it when it turns back, beside that of holding one unit throughout. There are no costs.

    The quotes are read once: each chunk of a ticker (see `sequence`) is summed up by itself,
    and a trade that was opened in an earlier chunk is added when the chunks are put together.
    """
    turned = F.col("prev_action") != F.col("trade_action")
    price_at = lambda action: F.when(turned & (F.col("trade_action") == action), F.col("price"))
    so_far = Window.partitionBy("ticker", "_chunk").orderBy(*sequence.ORDER).rowsBetween(Window.unboundedPreceding, 0)
    quotes = seq.select("ticker", "_chunk", "n", "price", (F.col("trade_action") == BUY).alias("holds"),
                        F.last(price_at(BUY), ignorenulls=True).over(so_far).alias("opened"), price_at(SELL).alias("closed"))
    gain = F.col("closed") - F.col("opened")
    chunks = quotes.groupBy("ticker", "_chunk").agg(
        F.count(gain).alias("n_trades"), F.count_if(gain > 0).alias("n_wins"),
        F.sum(gain).alias("profit"), F.min(gain).alias("worst_trade"),
        F.max(F.when(F.col("opened").isNull(), F.col("closed"))).alias("closed_earlier_one"),
        F.min_by("price", "n").alias("first"), F.max_by("price", "n").alias("last"),
        F.max_by("opened", "n").alias("opened"), F.max_by("holds", "n").alias("holds"))
    before = Window.partitionBy("ticker").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("carried", F.col("closed_earlier_one") - F.last("opened", ignorenulls=True).over(before))
    none = F.lit(0)
    results = chunks.groupBy("ticker").agg(
        (F.sum("n_trades") + F.count("carried")).alias("n_trades"),
        (F.sum("n_wins") + F.count_if(F.col("carried") > 0)).alias("n_wins"),
        F.sum(F.coalesce("profit", none) + F.coalesce("carried", none)).alias("profit"),
        F.min(F.least("worst_trade", "carried")).alias("worst_trade"),
        F.min_by("first", "_chunk").alias("first"), F.max_by("last", "_chunk").alias("last"),
        F.max_by("opened", F.when(F.col("opened").isNotNull(), F.col("_chunk"))).alias("opened"),
        F.max_by("holds", "_chunk").alias("holds"))
    exact = lambda column: column.cast("decimal(19,4)")
    return results.select(
        "ticker", "n_trades", "n_wins", F.col("profit").cast("decimal(38,4)").alias("profit"),
        exact(F.col("worst_trade")).alias("worst_trade"),
        exact(F.when(F.col("holds"), F.col("last") - F.col("opened"))).alias("open_profit"),
        exact(F.col("last") - F.col("first")).alias("hold_profit"))


def without_retries(decoded: DataFrame) -> DataFrame:
    """Usable quotes, those with the same message text once, at their first position.

    `decoded` comes from `landing.decode_quote_records`. The shuffle carries a digest of the
    text instead of the text.
    """
    quotes = decoded.where(F.col("reason").isNull())
    place = F.struct("arrival_ts", "partition", "offset")
    fields = F.struct("ticker", "price", "volume", "quote_ts")
    once = quotes.groupBy(F.unhex(F.sha2("value", 256)).alias("text")).agg(F.min(place).alias("place"), F.any_value(fields).alias("quote"))
    return once.select("quote.*", "place.*")


def candle_parts(quotes: DataFrame, seconds: int) -> DataFrame:
    """What each ticker's quotes of an interval add to its candle. Parts of the same candle,
    such as those of late quotes, are put together by `merge_candles`."""
    at = [F.col(name) for name in ("quote_ts", "arrival_ts", "partition", "offset")]
    priced = F.struct(*at, F.col("price"))
    return quotes.groupBy("ticker", wall_bucket(F.col("quote_ts"), seconds).alias("bucket_start")).agg(
        F.min(priced).alias("first"), F.max(priced).alias("last"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.count(F.lit(1)).alias("n_quotes"),
        F.max(F.when(F.col("volume").isNotNull(), F.struct(*at, F.col("volume")))).alias("last_volume"))


def merge_candles(*parts: DataFrame) -> DataFrame:
    """One part per candle from the parts of several batches of quotes."""
    rules: dict[str, Column] = {"first": F.min("first"), "last": F.max("last"), "high": F.max("high"), "low": F.min("low"),
                                "n_quotes": F.sum("n_quotes"), "last_volume": F.max("last_volume")}
    together = reduce(DataFrame.unionByName, parts)
    return together.groupBy("ticker", "bucket_start").agg(*[rule.alias(name) for name, rule in rules.items()])


def candles(parts: DataFrame) -> DataFrame:
    """Open, high, low and close price, the day's volume so far and the number of quotes."""
    return parts.select("ticker", "bucket_start", F.col("first.price").alias("open"), "high", "low",
                        F.col("last.price").alias("close"), F.col("last_volume.volume").alias("day_volume"), "n_quotes")
