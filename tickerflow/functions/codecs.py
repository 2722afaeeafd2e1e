"""Column expressions that decode and encode the pipeline's JSON messages."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow import schemas
from tickerflow.functions import json_fields as jf


def quote_fields(v: Column, values: dict[str, Column], obj: Column, kinds_ok: Column) -> dict[str, Column]:
    """Decode one Quote message, given as a parsed VARIANT with the values of its fields,
    whether it is an object and whether they have the right kinds (see `with_decoded`).

    Returns the typed quote fields plus `reason`: NULL for a usable quote,
    else the first of `not_json`, `bad_field`, `missing_ticker`, `missing_price`,
    `missing_timestamp`; and `unknown_fields`, the sorted names not in the Quote schema
    (nested ones as `inputMetadataDetails.name`).
    """
    reason = (
        F.when(~obj, F.lit("not_json"))
        .when(~kinds_ok, F.lit("bad_field"))
        .when(values["ticker"].isNull(), F.lit("missing_ticker"))
        .when(values["price"].isNull(), F.lit("missing_price"))
        .when(values["quote_ts"].isNull(), F.lit("missing_timestamp"))
    )
    unknown = F.array_sort(F.array_distinct(F.concat(
        jf.unknown_keys(v, schemas.QUOTE_WIRE_FIELDS),
        jf.unknown_keys(v, schemas.QUOTE_META_FIELDS, "$.inputMetadataDetails",
                        "inputMetadataDetails."),
    )))
    return {**{name: values[name] for name in QUOTE_COLUMNS}, "reason": reason, "unknown_fields": unknown}


def status_fields(v: Column, values: dict[str, Column], obj: Column, kinds_ok: Column) -> dict[str, Column]:
    """Decode one parsed Status message: typed fields, plus `reason` (NULL when usable):
    `not_json` when the text is not a JSON object, `bad_field` when a known field has the
    wrong kind. Absent fields are NULL."""
    reason = F.when(~obj, F.lit("not_json")).when(~kinds_ok, F.lit("bad_field"))
    names = [n for n in schemas.STATUS_FIELDS if not n.startswith("_")]
    return {**{n: values[n] for n in names}, "reason": reason}


def feed_fields(v: Column, values: dict[str, Column], obj: Column, kinds_ok: Column) -> dict[str, Column]:
    """Decode one parsed vendor feed event; `currency` falls back to `currency_quote`.
    `reason` is `not_json` or `bad_field` for frames that do not parse."""
    reason = F.when(~obj, F.lit("not_json")).when(~kinds_ok, F.lit("bad_field"))
    currency = F.coalesce(values["_currency"], values["_currency_quote"])
    return {**{n: values[n] for n in ["event", "symbol"]}, "currency": currency,
            **{n: values[n] for n in ["exchange", "type", "event_ts", "price", "day_volume"]}, "reason": reason}


def document_fields(v: Column, values: dict[str, Column], obj: Column, kinds_ok: Column) -> dict[str, Column]:
    """Decode one parsed document against the index's typed fields; `reason` is
    `not_json` or `bad_field` (for example a latency given as text or another date
    format). Fields the index does not know are ignored."""
    reason = F.when(~obj, F.lit("not_json")).when(~kinds_ok, F.lit("bad_field"))
    return {**{n: values[n] for n in schemas.DOCUMENT_FIELDS}, "reason": reason}


DECODERS = {"quote": (quote_fields, schemas.QUOTE_FIELDS), "status": (status_fields, schemas.STATUS_FIELDS),
            "feed": (feed_fields, schemas.FEED_FIELDS), "document": (document_fields, schemas.DOCUMENT_FIELDS)}


def with_decoded(df: DataFrame, text: Column, kind: str, out: str) -> DataFrame:
    """Add column `out`, the decoded struct of the JSON `text`.

    The text is parsed once into a VARIANT column and every field is read from it. The
    decode is observed (rows decoded and rows rejected, visible in the query's metrics);
    the observation also keeps later filters on the decoded fields above the decode, so
    the optimizer cannot inline the parse into a filter once per field. The struct is put
    together after it, so fields that nobody reads are not decoded.
    """
    decoder, spec = DECODERS[kind]
    parsed, *found = jf.with_fields(df.withColumn("_v", jf.parse(text)), "_v", spec)
    kept = [c for c in df.columns if c != out]
    fields = {f"{out}_{n}": c for n, c in decoder(F.col("_v"), *found).items()}
    decoded = parsed.select(*kept, *[c.alias(n) for n, c in fields.items()])
    metrics = [F.count(F.lit(1)).alias("rows"),
               F.count_if(F.col(f"{out}_reason").isNotNull()).alias("rejected")]
    observed = decoded.observe(f"decode_{kind}_{out}_{next(_OBSERVATION_IDS)}", *metrics)
    struct = F.struct(*[F.col(n).alias(n.removeprefix(f"{out}_")) for n in fields])
    return observed.select(*kept, struct.alias(out))


_OBSERVATION_IDS = itertools.count()


def with_object_flag(df: DataFrame, text: Column, out: str) -> DataFrame:
    return df.withColumn(out, jf.is_object(jf.parse(text)))


WALL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def quote_wire(ticker: Column, type_: Column, exchange: Column, price: Column, currency: Column,
               volume: Column, quote_ts: Column, experiment_case: Column,
               description: Column) -> Column:
    """A Quote as a struct in wire field order: price with four decimals, time as
    `yyyy-MM-dd HH:mm:ss`."""
    return F.struct(
        ticker.alias("ticker"), type_.alias("type"), exchange.alias("exchange"),
        price.cast("decimal(18,4)").alias("price"), currency.alias("currency"),
        volume.alias("volume"),
        F.date_format(quote_ts, WALL_TIME_FORMAT).alias("timestamp"),
        F.struct(experiment_case.alias("experimentCase"),
                 description.alias("description")).alias("inputMetadataDetails"),
    )


#: The typed quote columns in the order that `quote_wire` and `quote_json` take them.
QUOTE_COLUMNS = ["ticker", "type", "exchange", "price", "currency", "volume", "quote_ts",
                 "experiment_case", "description"]


def quote_json(*fields: Column) -> Column:
    """Canonical compact Quote JSON (fields as for `quote_wire`), nulls written."""
    return F.to_json(quote_wire(*fields), {"ignoreNullFields": "false"})


def status_json(quote: Column, max_price: Column, min_price: Column, diff_price: Column,
                trade_action: Column, platform: Column, processing_time_ms: Column) -> Column:
    """Status JSON: the Quote struct (`quote_wire`) as `recentQuota`, then range, change,
    action and metadata, which is null without a platform."""
    status = F.struct(
        quote.alias("recentQuota"),
        max_price.alias("maxPrice"), min_price.alias("minPrice"), diff_price.alias("diffPrice"),
        trade_action.alias("tradeAction"),
        F.when(platform.isNotNull(), F.struct(
            platform.alias("streamProcessing"),
            processing_time_ms.alias("processingTimeInMillis"))).alias("resultMetadataDetails"),
    )
    return F.to_json(status, {"ignoreNullFields": "false"})
