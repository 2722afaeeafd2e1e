"""Decode landed topic records into typed tables, with a quarantine of the rest.

All work is per row and map-side; the only shuffle is the removal of identical landed
copies, keyed by topic position. It comes after the decoding, so that only the fields that
are read further on travel, and not the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import codecs

QUOTE_OUTPUT = ["partition", "offset", "arrival_ts", "ticker", "type", "exchange", "price",
                "currency", "volume", "quote_ts", "experiment_case", "description"]

POSITION = ["partition", "offset"]


def decode_quote_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Topic records with the decoded quote fields, `reason` (NULL when usable) and
    `unknown_fields`. Strict decoding also rejects a record with unknown fields."""
    out = codecs.with_decoded(records, F.col("value"), "quote", "_q").select(
        "partition", "offset", "record_ts", "key", "value",
        F.col("record_ts").alias("arrival_ts"),
        *[F.col("_q")[c].alias(c) for c in
          ["ticker", "type", "exchange", "price", "currency", "volume", "quote_ts",
           "experiment_case", "description", "unknown_fields"]],
        F.col("_q.reason").alias("reason"),
    )
    if strict:
        out = out.withColumn(
            "reason",
            F.coalesce("reason", F.when(F.size("unknown_fields") > 0, F.lit("unknown_field"))))
    return out


def quotes_from_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Usable quotes, one row per landed record (identical copies are not yet removed)."""
    return decode_quote_records(records, strict).where(F.col("reason").isNull()).select(*QUOTE_OUTPUT)


def distinct_positions(records: DataFrame) -> DataFrame:
    """One row per topic position: identical landed copies count once."""
    return records.dropDuplicates(POSITION)


def land_quotes(records: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(typed quotes, quarantine) over distinct topic positions."""
    decoded = decode_quote_records(records, strict)
    quotes = decoded.where(F.col("reason").isNull()).select(*QUOTE_OUTPUT)
    rejects = decoded.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "record_ts", "value", "reason")
    return distinct_positions(quotes), distinct_positions(rejects)
