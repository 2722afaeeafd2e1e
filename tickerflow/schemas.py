"""Record layouts of the quote pipeline: wire fields, typed columns and labels."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tickerflow.functions.json_fields import Field

PRICE = DecimalType(18, 4)
PRICE_DIFF = DecimalType(19, 4)

# Stream-processing platform labels carried in status metadata.
PLATFORMS = ["KAFKA_STREAMS", "FLINK", "SPARK", "AWS_KINESIS_LAMBDA"]
DEFAULT_PLATFORM = "SPARK"

# Zone in which quote wall times are written by the producers.
PRODUCER_ZONE = "Europe/Warsaw"

# Trade signal labels; a ticker starts as SELL.
BUY, SELL = "BUY", "SELL"

# Wire field names of a Quote, in the order the producers write them.
QUOTE_WIRE_FIELDS = ["ticker", "type", "exchange", "price", "currency", "volume", "timestamp",
                     "inputMetadataDetails"]
QUOTE_META_FIELDS = ["experimentCase", "description"]

QUOTE_FIELDS = {
    "ticker": Field("$.ticker", "string"),
    "type": Field("$.type", "string"),
    "exchange": Field("$.exchange", "string"),
    "price": Field("$.price", "decimal", "decimal(18,4)"),
    "currency": Field("$.currency", "string"),
    "volume": Field("$.volume", "integer"),
    "quote_ts": Field("$.timestamp", "wall_time"),
    "_meta": Field("$.inputMetadataDetails", "object"),
    "experiment_case": Field("$.inputMetadataDetails.experimentCase", "string"),
    "description": Field("$.inputMetadataDetails.description", "string"),
}

# Status wire fields; recentQuota holds a whole Quote.
STATUS_FIELDS = {
    "_quote": Field("$.recentQuota", "object"),
    "ticker": Field("$.recentQuota.ticker", "string"),
    "type": Field("$.recentQuota.type", "string"),
    "exchange": Field("$.recentQuota.exchange", "string"),
    "price": Field("$.recentQuota.price", "decimal", "decimal(18,4)"),
    "currency": Field("$.recentQuota.currency", "string"),
    "volume": Field("$.recentQuota.volume", "integer"),
    "quote_ts": Field("$.recentQuota.timestamp", "wall_time"),
    "_meta": Field("$.recentQuota.inputMetadataDetails", "object"),
    "experiment_case": Field("$.recentQuota.inputMetadataDetails.experimentCase", "string"),
    "description": Field("$.recentQuota.inputMetadataDetails.description", "string"),
    "max_price": Field("$.maxPrice", "decimal", "decimal(18,4)"),
    "min_price": Field("$.minPrice", "decimal", "decimal(18,4)"),
    "diff_price": Field("$.diffPrice", "decimal", "decimal(19,4)"),
    "trade_action": Field("$.tradeAction", "string"),
    "_result": Field("$.resultMetadataDetails", "object"),
    "platform": Field("$.resultMetadataDetails.streamProcessing", "string"),
    "processing_time_ms": Field("$.resultMetadataDetails.processingTimeInMillis", "long"),
}

# Vendor feed event fields; `currency_quote` stands in for a missing `currency`.
FEED_FIELDS = {
    "event": Field("$.event", "string"),
    "symbol": Field("$.symbol", "string"),
    "_currency": Field("$.currency", "string"),
    "_currency_quote": Field("$.currency_quote", "string"),
    "exchange": Field("$.exchange", "string"),
    "type": Field("$.type", "string"),
    "event_ts": Field("$.timestamp", "long"),
    "price": Field("$.price", "double"),
    "day_volume": Field("$.day_volume", "long"),
}

# A stored document as the search index maps it: seven typed fields, no numeric coercion
# from text, one date format; other fields are kept in the source but not indexed.
DOCUMENT_FIELDS = {
    "id": Field("$.id", "string"),
    "timestamp": Field("$.timestamp", "wall_time"),
    "streamPlatform": Field("$.streamPlatform", "string"),
    "processingTimeInMillis": Field("$.processingTimeInMillis", "long"),
    "experimentCase": Field("$.experimentCase", "string"),
    "comment": Field("$.comment", "string"),
    "message": Field("$.message", "string"),
}

# The event that only acknowledges a feed subscription.
CONTROL_EVENT = "subscribe-status"

QUOTE_COLUMNS = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("arrival_ts", TimestampType()),
    StructField("ticker", StringType()),
    StructField("type", StringType()),
    StructField("exchange", StringType()),
    StructField("price", PRICE),
    StructField("currency", StringType()),
    StructField("volume", LongType()),
    StructField("quote_ts", TimestampNTZType()),
    StructField("experiment_case", StringType()),
    StructField("description", StringType()),
])

# Landed topic records (quotes or statuses).
TOPIC_RECORD = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("record_ts", TimestampType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
])

DOCUMENT = StructType([
    StructField("id", StringType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("streamPlatform", StringType()),
    StructField("processingTimeInMillis", LongType()),
    StructField("experimentCase", StringType()),
    StructField("comment", StringType()),
    StructField("message", StringType()),
])

FEED_FRAME = StructType([
    StructField("frame_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("payload", StringType()),
])

QUOTE_FILE = StructType([
    StructField("path", StringType()),
    StructField("modified_at", TimestampType()),
    StructField("content", StringType()),
])

# How a consumer read the quote topic: one row per read, `until_offset` not itself read.
TOPIC_READ = StructType([
    StructField("read_id", LongType()),
    StructField("partition", IntegerType()),
    StructField("from_offset", LongType()),
    StructField("until_offset", LongType()),
    StructField("read_at", TimestampType()),
])
