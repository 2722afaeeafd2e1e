"""Typed status table, flat documents and checks over published statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import codecs, ids
from tickerflow.operators.landing import distinct_positions

STATUS_COLUMNS = ["ticker", "price", "quote_ts", "max_price", "min_price", "diff_price",
                  "trade_action", "platform", "processing_time_ms", "experiment_case",
                  "description"]
POSITION_ORDER = ["record_ts", "partition", "offset"]


def decode_status_records(records: DataFrame) -> DataFrame:
    """Records with the decoded status fields and `reason` (NULL when usable)."""
    return codecs.with_decoded(records, F.col("value"), "status", "_s").select(
        "partition", "offset", "record_ts", "key", "value",
        *[F.col("_s")[c].alias(c) for c in STATUS_COLUMNS], F.col("_s.reason").alias("reason"))


def land_statuses(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed statuses keeping the raw text, quarantine) over distinct topic positions."""
    decoded = decode_status_records(distinct_positions(records))
    good = decoded.where(F.col("reason").isNull()).select(
        "partition", "offset", "record_ts", "key", *STATUS_COLUMNS, F.col("value").alias("raw"))
    bad = decoded.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "record_ts", "value", "reason")
    return good, bad


def compact_log(records: DataFrame) -> DataFrame:
    """What a compacted topic keeps: the greatest offset per (partition, key)."""
    last = F.max_by(F.struct("offset", "record_ts", "value"), F.col("offset"))
    return (records.where(F.col("key").isNotNull()).groupBy("partition", "key")
            .agg(last.alias("_r"))
            .select("partition", "key", "_r.offset", "_r.record_ts", "_r.value"))


def short_content_ids(records: DataFrame) -> DataFrame:
    texts = records.select("value").distinct()
    return texts.select("value", ids.short_id(F.col("value")).alias("short_id"))


def latest_per_platform(statuses: DataFrame) -> DataFrame:
    last = F.max_by(
        F.struct("partition", "offset", "price", "max_price", "min_price", "diff_price",
                 "trade_action"),
        F.struct(*POSITION_ORDER))
    return (statuses.where(F.col("ticker").isNotNull()).groupBy("ticker", "platform")
            .agg(last.alias("_l"), F.count(F.lit(1)).alias("n_statuses"))
            .select("ticker", "platform", "_l.*", "n_statuses"))


def platform_agreement(statuses: DataFrame) -> DataFrame:
    kept = statuses.where(F.col("ticker").isNotNull() & F.col("platform").isNotNull())
    last = latest_per_platform(kept)

    def spread(c: str) -> Column:
        return (F.max(c) - F.min(c)).cast("decimal(19,4)")

    out = last.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("int").alias("n_platforms"),
        F.array_sort(F.collect_set("trade_action")).alias("actions"),
        spread("max_price").alias("max_price_spread"),
        spread("min_price").alias("min_price_spread"),
    )
    agree = ((F.col("n_platforms") >= 2) & (F.size("actions") == 1)
             & F.coalesce(F.col("max_price_spread") == 0, F.lit(False))
             & F.coalesce(F.col("min_price_spread") == 0, F.lit(False)))
    return out.withColumn("agree", agree)


def consistency_check(statuses: DataFrame) -> DataFrame:
    p, hi, lo = F.col("price"), F.col("max_price"), F.col("min_price")
    out_of_range = (p.isNotNull() & hi.isNotNull() & lo.isNotNull()
                    & ((p > hi) | (p < lo) | (lo > hi)))
    bad_action = ~F.coalesce(F.col("trade_action").isin("BUY", "SELL"), F.lit(False))
    return statuses.groupBy("platform").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(out_of_range).alias("n_range"),
        F.count_if(bad_action).alias("n_action"),
        F.count_if(F.col("processing_time_ms") < 0).alias("n_negative"),
        F.count_if(F.col("ticker").isNull() | F.col("price").isNull()).alias("n_missing_quote"),
    )


def wall_to_instant(wall: Column, zone: str) -> Column:
    """A wall time in `zone` as an instant; a time in a daylight-saving gap moves later by
    the gap, and in an overlap the earlier offset applies."""
    return F.make_timestamp(F.year(wall), F.month(wall), F.dayofmonth(wall), F.hour(wall),
                            F.minute(wall), F.second(wall).cast("decimal(8,6)"), F.lit(zone))


def record_latency(statuses: DataFrame, zone: str) -> DataFrame:
    instant = wall_to_instant(F.col("quote_ts"), zone)
    kept = statuses.where(F.col("quote_ts").isNotNull()).withColumn("quote_instant", instant)
    delivery = F.timestamp_diff("MILLISECOND", F.col("quote_instant"), F.col("record_ts"))
    return kept.select(
        "partition", "offset", "ticker", "platform", "quote_instant",
        delivery.alias("delivery_ms"), F.col("processing_time_ms").alias("reported_ms"),
        (delivery - F.col("processing_time_ms")).alias("excess_ms"))


def status_documents(decoded: DataFrame, consumed_at: Column | None = None) -> DataFrame:
    """Flat documents from decoded status messages: content id, platform, latency, case,
    description as comment, and the message text unchanged."""
    consumed_at = consumed_at if consumed_at is not None else F.localtimestamp()
    return decoded.select(
        ids.sha256_id(F.col("value")).alias("id"),
        consumed_at.cast("timestamp_ntz").alias("consumed_at"),
        F.col("platform").alias("stream_platform"), "processing_time_ms", "experiment_case",
        F.col("description").alias("comment"), F.col("value").alias("message"),
        "partition", "offset", "record_ts",
    )


def upsert_by_id(docs: DataFrame) -> DataFrame:
    """One document per id: the message with the greatest (record_ts, partition, offset)."""
    cols = [c for c in docs.columns if c != "id"]
    last = F.max_by(F.struct(*cols), F.struct(*POSITION_ORDER))
    return docs.groupBy("id").agg(last.alias("_d")).select("id", *[f"_d.{c}" for c in cols])


def enforce_document_schema(docs_json: DataFrame, text: str = "json") -> tuple[DataFrame, DataFrame]:
    """(typed documents, rejects) from documents given as JSON text: each must be an
    object whose known fields have the index's types; extra fields are dropped."""
    decoded = codecs.with_decoded(docs_json, F.col(text), "document", "_d")
    good = decoded.where(F.col("_d.reason").isNull()).select(
        *[F.col("_d")[c].alias(c) for c in ["id", "timestamp", "streamPlatform",
                                             "processingTimeInMillis", "experimentCase",
                                             "comment", "message"]])
    bad = decoded.where(F.col("_d.reason").isNotNull()).select(
        F.col(text), F.col("_d.reason").alias("reason"))
    return good, bad
