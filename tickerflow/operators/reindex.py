"""Rebuilding the search index from stored documents, whose flat fields may be damaged."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import codecs, ids
from tickerflow.operators.reports import wall_bucket

#: Each stored field and the field of the message that it was copied from.
COPIED = {"streamPlatform": "platform", "processingTimeInMillis": "processing_time_ms",
          "experimentCase": "experiment_case", "comment": "description"}


def rebuild_index(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(index, quarantine): one document per distinct message, with its fields read from the
    message again, and the documents whose message is not a status.

    `n_documents` counts the stored documents of a message, `n_damaged` those that disagree
    with it.
    """
    decoded = codecs.with_decoded(docs, F.col("message"), "status", "status")
    usable = F.col("status.reason").isNull()
    intact = reduce(and_, [F.col(stored).eqNullSafe(F.col(f"status.{name}")) for stored, name in COPIED.items()])
    fields = F.struct(F.col("status.platform").alias("stream_platform"), F.col("status.processing_time_ms"),
                      F.col("status.experiment_case"), F.col("status.description").alias("comment"), "message")
    index = decoded.where(usable).groupBy(ids.sha256_id(F.col("message")).alias("id")).agg(
        F.any_value(fields).alias("document"), F.max("timestamp").alias("newest"),
        F.count(F.lit(1)).alias("n_documents"), F.count_if(~intact).alias("n_damaged"))
    index = index.select("id", wall_bucket(F.col("newest"), 1).alias("timestamp"), "document.*", "n_documents", "n_damaged")
    return index, decoded.where(~usable).select(*docs.columns, F.col("status.reason").alias("reason"))
