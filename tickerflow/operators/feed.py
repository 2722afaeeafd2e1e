"""Vendor feed frames: typed feed events, normalized quotes and a quality breakdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import codecs
from tickerflow.operators.quantiles import exact_median, nearest_rank
from tickerflow.schemas import CONTROL_EVENT, PRODUCER_ZONE


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def decode_frames(frames: DataFrame) -> DataFrame:
    """Frames with the decoded feed fields and `reason` (NULL when the payload parses)."""
    return codecs.with_decoded(frames, F.col("payload"), "feed", "_e").select(
        "frame_id", "received_at", "payload", "_e.*")


def feed_events(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).select(
        "frame_id", "received_at", "event", "symbol", "currency", "exchange", "type", "event_ts",
        "price", "day_volume")


def normalize_price(price: Column) -> Column:
    """A feed double rounded to 16 significant digits, then half-up to 4 decimals."""
    sixteen = F.format_string("%.15e", price)
    return F.when(price.isNotNull(), sixteen.try_cast("decimal(38,18)").try_cast("decimal(18,4)"))


def epoch_to_wall(seconds: Column, zone: str) -> Column:
    """Epoch seconds shown as wall time in `zone` (daylight saving applied); NULL beyond the
    years 1 to 9999."""
    seconds = F.when(seconds.between(-62135596800, 253402214400), seconds)
    utc_wall = F.timestamp_add("SECOND", seconds, _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def is_control() -> Column:
    """A subscription acknowledgement."""
    return F.col("reason").isNull() & F.coalesce(F.col("event") == CONTROL_EVENT, F.lit(False))


def time_fits() -> Column:
    """The frame has no time, or one that a wall time can show."""
    return F.col("event_ts").isNull() | epoch_to_wall(F.col("event_ts"), "UTC").isNotNull()


def is_published() -> Column:
    """A parsed frame that is no acknowledgement and has a symbol, and a price and time that
    fit their columns."""
    return (F.col("reason").isNull() & ~is_control() & F.col("symbol").isNotNull()
            & normalize_price(F.col("price")).isNotNull() & time_fits())


def feed_quotes(decoded: DataFrame, experiment_case: str | None, description: str | None,
                zone: str = PRODUCER_ZONE, now: Column | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """Published feed events as tagged quotes with their canonical JSON, and the frame's
    columns named in `keep`."""
    now = now if now is not None else F.current_timestamp()
    # Quote times are whole seconds on the wire, so "now" is cut to the second too.
    now_wall = epoch_to_wall(F.unix_seconds(now), zone)
    quote_ts = F.coalesce(epoch_to_wall(F.col("event_ts"), zone), now_wall)
    out = decoded.where(is_published()).select(
        "frame_id", *(keep or []), F.col("symbol").alias("ticker"), "type", "exchange",
        normalize_price(F.col("price")).alias("price"), "currency",
        F.col("day_volume").alias("volume"), quote_ts.alias("quote_ts"),
        F.lit(experiment_case).cast("string").alias("experiment_case"),
        F.lit(description).cast("string").alias("description"))
    value = codecs.quote_json(*[F.col(c) for c in [
        "ticker", "type", "exchange", "price", "currency", "volume", "quote_ts",
        "experiment_case", "description"]])
    return out.withColumn("value", value)


def feed_rejects(decoded: DataFrame) -> DataFrame:
    """Frames that cannot be published, with their raw payload; acknowledgements are no
    quotes and are left out."""
    why = F.coalesce(F.col("reason"),
                     F.when(F.col("symbol").isNull(), F.lit("missing_symbol")),
                     F.when(F.col("price").isNull(), F.lit("missing_price")),
                     F.when(~time_fits(), F.lit("time_out_of_range")),
                     F.lit("price_out_of_range"))
    return decoded.where(~is_published() & ~is_control()).select("frame_id", "received_at", "payload",
                                                 why.alias("reason"))


def feed_quality(decoded: DataFrame) -> DataFrame:
    """Frames per symbol and outcome: not_json, control, published or incomplete."""
    not_json = F.coalesce(F.col("reason") == "not_json", F.lit(False))
    outcome = (F.when(not_json, F.lit("not_json"))
               .when(F.coalesce(F.col("event") == CONTROL_EVENT, F.lit(False)), F.lit("control"))
               .when(is_published(), F.lit("published"))
               .otherwise(F.lit("incomplete")))
    symbol = F.when(~not_json, F.col("symbol"))
    return decoded.groupBy(symbol.alias("symbol"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"))


def latency_by_symbol(frames: DataFrame) -> DataFrame:
    """Per symbol, how long after their event's time frames arrived, in microseconds.

    Frames delivered twice count once; acknowledgements are left out. Times outside the
    years 1 to 9999 give no delay.
    """
    decoded = decode_frames(frames)
    event = F.col("event").isNull() | (F.col("event") != CONTROL_EVENT)
    known = F.col("event_ts").between(-62135596800, 253402300799)
    delay = F.when(known, F.unix_micros("received_at") - F.col("event_ts") * 1_000_000)
    kept = decoded.where(F.col("reason").isNull() & F.col("symbol").isNotNull() & event)
    # Copies are removed from the delays, not from the frames: every figure below then reads
    # the same shuffle, and frames are decoded once.
    delays = kept.select("frame_id", "symbol", delay.alias("delay"))
    rows = delays.dropDuplicates(["frame_id"]).select("symbol", "delay")
    spread = exact_median(rows, ["symbol"], "delay", "median_delay_us", {"p95_delay_us": nearest_rank(0.95)}, count_rows="n_frames")
    ends = rows.groupBy("symbol").agg(F.max("delay").alias("max_delay_us"), F.count_if(F.col("delay") < 0).alias("n_negative"),
                                      F.count_if(F.col("delay").isNull()).alias("n_no_time"))
    return spread.join(ends, "symbol").select("symbol", "n_frames", "n_no_time", "median_delay_us", "p95_delay_us", "max_delay_us", "n_negative")
