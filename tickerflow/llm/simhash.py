"""Near-duplicate documents by SimHash fingerprints within a bit distance.

Documents are reduced to distinct fingerprints first, so copies cost nothing further. Two
fingerprints within `radius` bits agree on whole blocks of bits; each fingerprint is filed
under every choice of two of `radius + 2` blocks, which loses no pair. What is filed under
one key forms a tile; larger keys are split and their tiles paired, so no task ever holds
an unbounded key. Tiles whose bit counts differ by more than the radius never meet. Inside, numpy compares by exclusive-or and bit counts, in the order of
the fingerprints' own bit counts, and stops where those differ by more than the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickerflow.llm.components import connected_components

TILE_ROWS = 2048


def fingerprint(text: str, shingle_words: int) -> int:
    """64 bits: each is set if it is set in over half of the hashes of the text's shingles.

    Words are what ASCII white space leaves, with A-Z in lower case. Fewer words than a
    shingle has: all of them are the one shingle. No words: 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, count = b" ".join(words), max(1, len(words) - shingle_words + 1)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    spans = zip(starts[:count], starts[min(shingle_words, len(words)) :])
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in spans], ">u8")
    bits = sum(np.unpackbits(part.view("u1").reshape(-1, 8), axis=1).sum(0, dtype="i8") for part in np.split(hashes, range(1 << 16, count, 1 << 16)))
    return int.from_bytes(np.packbits(2 * bits > count).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text as a signed long. Null counts as empty."""

    @F.pandas_udf(LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return fingerprints(F.coalesce(text, F.lit("")))


def block_keys(print_: Column, radius: int) -> Column:
    """Array of keys; fingerprints within the radius share at least one of them."""
    edges = np.linspace(0, 64, radius + 3).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [(a | b) - (1 << 64) * ((a | b) >> 63) for a, b in combinations(blocks, 2)]
    return F.array(*[F.xxhash64(F.lit(n), print_.bitwiseAND(F.lit(mask))) for n, mask in enumerate(masks)])


def tile_links(tile: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect what is within the radius, without those that close a circle.

    Rows are sorted by tile and, within a tile, by the fingerprints' bit counts.
    """
    ones = np.bitwise_count(prints).astype("i8")
    root = np.arange(len(prints))
    left, step, found = root, 0, []
    while len(left):
        step += 1
        left = left[left + step < len(prints)]
        right = left + step
        near = (tile[left] == tile[right]) & (ones[right] - ones[left] <= radius)
        left, right = left[near], right[near]
        new = (np.bitwise_count(prints[left] ^ prints[right]) <= radius) & (root[left] != root[right])
        for a, b in zip(left[new].tolist(), right[new].tolist()):
            low, high = sorted((_top(root, a), _top(root, b)))
            if low != high:
                root[high] = low
                found.append((a, b))
        if new.any():
            while (root != root[root]).any():
                root = root[root]
    pairs = np.array(found, "i8").reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _top(root: np.ndarray, row: int) -> int:
    while root[row] != row:
        row = root[row]
    return int(row)


def near_links(prints: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) between nodes that connect all fingerprints within the radius.

    `prints`: distinct `print` (long) with its `node` (long).
    """
    filed = prints.withColumn("key", F.explode(block_keys(F.col("print"), radius)))
    large = filed.groupBy("key").agg(F.count("*").alias("rows")).filter(F.col("rows") > tile_rows)
    parts, band = F.coalesce(F.ceil(F.col("rows") / tile_rows), F.lit(1)), F.floor(F.bit_count("print") / (radius + 1))
    tiles = (
        filed.join(large, "key", "left")
        .withColumn("own", F.pmod(F.xxhash64("print"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1)))
        .withColumn("band", F.explode(F.when(parts > 1, F.array(band - 1, band)).otherwise(F.array(F.lit(0).cast("long")))))
        .select(F.xxhash64("key", "band", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "print", "node")
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), "i8")
        for batch in [*_arrays(batches), None]:
            rows = rest if batch is None else np.concatenate([rest, batch], axis=1)
            cut = rows.shape[1] if batch is None else int(np.searchsorted(rows[0], rows[0, -1]))
            tile, found, node = rows[:, :cut]
            rest = rows[:, cut:]
            a, b = tile_links(tile, found.view("u8"), radius)
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    ordered = tiles.repartition("tile").sortWithinPartitions("tile", F.bit_count("print"))
    return ordered.mapInArrow(links, "a long, b long")


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])


def near_duplicates(docs: DataFrame, shingle_words: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: `id_col`, `print` (long) and `component_id`, the smallest id that links reach.

    Null and empty texts share the fingerprint 0 and are linked like any others. Repeated
    rows and ids stay. A null id is never a component's name: a document without an id
    whose fingerprint no other document has gets a null component and no links.
    """
    prints = docs.select(F.col(id_col).alias("doc"), simhash(F.col(text_col), shingle_words).alias("print")).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("doc").alias("node"))
    links = near_links(nodes.filter(F.col("node").isNotNull()), radius)
    roots = connected_components(links)
    named = nodes.join(roots, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "print").select(F.col("doc").alias(id_col), "print", "component_id")
