"""Extension points: a user's ordered fold per key, and a pluggable document consumer.

A user fold is arbitrary Python, so it runs in pandas workers over Arrow batches. In
batch, Spark shuffles by key and sorts each partition by (key, order); the fold then
streams through the rows of each key in order, holding only the current key's state,
so memory stays bounded however many rows a key has. A general fold is sequential by
nature, so a key's rows are folded by one task; the built-in analytics use the chunked
engine in `tickerflow.operators.sequence` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickerflow.streaming import refold

Init = Callable[[dict], dict]
Update = Callable[[dict, dict], dict]


def _emit(key: Any, state: dict, key_col: str, fields: list[str]) -> dict:
    row = {key_col: key}
    row.update({f: state.get(f) for f in fields})
    return row


def fold_by_key(rows: DataFrame, init: Init, update: Update, out_schema: StructType,
                key: str = "ticker", order: list[str] | None = None,
                partitions: int | None = None) -> DataFrame:
    """Run `init` on each key's first row and `update` on every later one, in `order`;
    one output row per key with the final state. `out_schema` lists the key and the
    state fields to output."""
    order = order or ["arrival_ts", "partition", "offset"]
    fields = [f.name for f in out_schema.fields if f.name != key]
    n = partitions or rows.sparkSession.sparkContext.defaultParallelism
    ordered = rows.repartition(n, key).sortWithinPartitions(key, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        out: list[dict] = []
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                k = rec[key]
                if state is None or k != current:
                    if state is not None:
                        out.append(_emit(current, state, key, fields))
                    current, state = k, init(rec)
                else:
                    state = update(state, rec)
            if out:
                yield pd.DataFrame(out, columns=[key, *fields])
                out = []
        if state is not None:
            yield pd.DataFrame([_emit(current, state, key, fields)], columns=[key, *fields])

    return ordered.mapInPandas(run, out_schema)


def run_keyed_fold(rows: DataFrame, init: Init, update: Update, out_schema: StructType, out: str,
                   checkpoint: str, identity: list[str], key: str = "ticker",
                   order: list[str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """The same fold on a stream: keeps `out`/states, per micro-batch the results of the keys
    it reached. Those keys are folded again from their stored rows, as a general fold cannot
    take in a row that belongs before others; rows equal in `identity` count once."""
    def fold(batch: DataFrame, batch_id: int) -> None:
        new = refold.store(batch, f"{out}/rows", batch_id)
        known = refold.stored_until(batch.sparkSession, f"{out}/rows", batch_id)
        reached = known.join(new.select(key).distinct(), key, "left_semi").dropDuplicates(identity)
        refold.store(fold_by_key(reached, init, update, out_schema, key, order), f"{out}/states", batch_id)

    return (rows.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def run_document_consumer(source: DataFrame, mapper: Callable[[DataFrame], DataFrame],
                          writer: Callable[[DataFrame, int], None], checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Consume a status stream with a user's status-to-document mapping and writer.

    `mapper` turns the stream of status records into documents (any DataFrame
    transformation); `writer(batch, batch_id)` stores one micro-batch and must be
    idempotent per batch id, as a batch is replayed after a failure.
    """
    docs = source.transform(mapper)
    return (docs.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def drawdown_init(row: dict) -> dict:
    """Example fold: the deepest fall from the highest price so far, and traded volume."""
    return {"n_quotes": 1, "peak": row["price"], "drawdown": Decimal(0),
            "total_volume": row["volume"] or Decimal(0)}


def drawdown_update(state: dict, row: dict) -> dict:
    peak = max(state["peak"], row["price"])
    return {"n_quotes": state["n_quotes"] + 1, "peak": peak,
            "drawdown": max(state["drawdown"], peak - row["price"]),
            "total_volume": state["total_volume"] + (row["volume"] or 0)}


DRAWDOWN_SCHEMA = "ticker string, n_quotes long, peak decimal(18,4), drawdown decimal(19,4), total_volume decimal(38,0)"


def drawdown_rows(quotes: DataFrame) -> DataFrame:
    """Quote columns the example fold reads; decimals stay exact in Python, and None if null."""
    return quotes.select("ticker", "arrival_ts", "partition", "offset", "price",
                         F.col("volume").cast("decimal(38,0)").alias("volume"))
