"""Exact highest inner products by a three-phase uniform threshold.

A score is the sum of partial scores over slices of the vectors. Phase one takes the best
of each slice's list, scores them in full, and the k-th best total over all rows is a safe
cutoff. Any row that reaches it must hold an equal share of it in some slice, so phase two
collects just those rows, and phase three scores them in full. Queries and candidates meet
in blocks of bounded size, and each block returns k rows per query at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4
QUERY_ROWS, CANDIDATE_ROWS = 512, 8192


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null if any is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _blocks(rows: DataFrame, size: int, name: str, *more: str) -> tuple[DataFrame, int]:
    """Rows in blocks of about `size`, as arrays, and the number of blocks."""
    count = max(1, -(-rows.count() // size))
    block = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    packed = rows.groupBy("dims", block.alias(f"{name}_block")).agg(F.collect_list(F.struct("id", "vector", *more)).alias("rows"))
    arrays = [F.col("rows.id").alias(f"{name}_id"), F.flatten("rows.vector").alias(f"{name}_vector"), *[F.col(f"rows.{column}") for column in more]]
    return packed.select("dims", f"{name}_block", *arrays), count


def _products(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Exact partial products by slice: in doubles where those hold every sum."""
    widest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * max(1, left.shape[1])
    kind = "f8" if widest < 2**53 else "i8"
    slices = np.array_split(np.arange(left.shape[1]), SLICES)
    return [(left[:, part].astype(kind) @ right[:, part].astype(kind).T).astype("i8") for part in slices]


def _meet(queries: DataFrame, count: int, candidates: DataFrame, work: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Runs `work` on each pair of a query block and a candidate block."""
    pairs = candidates.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).join(queries, ["dims", "query_block"])
    kinds = {name: pa.list_(pa.int64()) if "<" in kind else pa.int64() for name, kind in map(str.split, schema.split(", "))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                cell = {name: batch.column(name)[n] for name in batch.schema.names}
                dims = cell["dims"].as_py()
                ids = [cell[name].values.to_numpy() for name in ("query_id", "candidate_id")]
                vectors = [cell[name].values.to_numpy().reshape(-1, dims) for name in ("query_vector", "candidate_vector")]
                rows = zip(*work(*ids, _products(*vectors), cell))
                if columns := [pa.array(column, kind) for column, kind in zip(rows, kinds.values())]:
                    yield pa.RecordBatch.from_arrays(columns, list(kinds))

    return pairs.mapInArrow(run, schema)


def top_products(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's `k` candidates of the highest integer inner product: `query_id`, `rank`
    from 1, `vec_id`, `score`. Ties go to the smaller id; a query never finds its own id.

    Rows with a null id, or a vector that is null or holds null or non-finite components,
    take no part, and only vectors of one length meet. Repeated rows count once each.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col)).alias("vector"), is_query.alias("asked"))
    rows = rows.filter("id is not null and size(vector) > 0").withColumn("dims", F.size("vector"))
    asked = rows.filter("asked").drop("asked")
    candidates, _ = _blocks(rows.drop("asked"), CANDIDATE_ROWS, "candidate")
    queries, count = _blocks(asked.dropDuplicates(["id", "dims"]), QUERY_ROWS, "query")

    def first_lists(query: np.ndarray, found: np.ndarray, parts: list[np.ndarray], _: dict) -> Iterator[tuple]:
        total = sum(parts)
        for n, own in enumerate(query):
            others = np.flatnonzero(found != own)
            lists = [others[np.argpartition(-part[n, others], min(k, len(others)) - 1)[:k]] for part in parts] if len(others) else [others]
            best = -np.sort(-total[n, np.unique(np.concatenate(lists))])[:k]
            yield own, best.tolist(), [int(part[n].min()) for part in parts]

    gathered = _meet(queries, count, candidates, first_lists, "id long, best array<long>, floors array<long>")
    cutoffs = gathered.groupBy("id").agg(
        F.get(F.sort_array(F.flatten(F.collect_list("best")), asc=False), F.lit(k - 1)).alias("cutoff"),
        F.array(*[F.min(F.get("floors", F.lit(n))) for n in range(SLICES)]).alias("floors"),
    )
    bounded, count = _blocks(asked.dropDuplicates(["id", "dims"]).join(cutoffs, "id"), QUERY_ROWS, "query", "cutoff", "floors")

    def sufficient(query: np.ndarray, found: np.ndarray, parts: list[np.ndarray], cell: dict) -> Iterator[tuple]:
        cutoffs, floors = cell["cutoff"].as_py(), cell["floors"].as_py()
        for n, own in enumerate(query):
            near = found != own
            if cutoffs[n] is not None:
                share = (cutoffs[n] - sum(floors[n])) / SLICES
                near &= np.logical_or.reduce([part[n] - low >= share - 1e-6 * abs(share) for part, low in zip(parts, floors[n])])
            rows = np.flatnonzero(near)
            total = sum(part[n, rows] for part in parts)
            if cutoffs[n] is not None:
                rows, total = rows[total >= cutoffs[n]], total[total >= cutoffs[n]]
            for at in np.lexsort((found[rows], -total))[:k].tolist():
                yield own, found[rows[at]], total[at]

    enough = _meet(bounded, count, candidates, sufficient, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return enough.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
