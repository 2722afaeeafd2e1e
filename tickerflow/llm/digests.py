"""Similarity digests of documents: rare byte windows in chained Bloom filters.

Every 64-byte window of a text is ranked by how rare its entropy is in the corpus. Windows
that stay the rarest among their neighbours are the text's features. They are hashed into
a chain of Bloom filters of 160 features each; texts are alike as far as their filters
share more bits than chance gives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 64
#: Times a window must be the rarest of 64 neighbours to be a feature.
POPULAR = 16
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
BINS = 256
#: Longer texts are digested in parts of so many bytes, which bounds memory.
PART_BYTES = 1 << 20
#: Windows under this entropy, in bits, say little; they are features only for want of others.
PLAIN = 1.5

_SUMS = np.array([0, *(round(c * np.log2(c) * 4096) for c in range(1, WINDOW + 1))], "i8")
_GAINS = np.append(0, np.diff(_SUMS))


def entropy_bins(data: np.ndarray) -> np.ndarray:
    """The entropy of each 64-byte window, as one of 256 equal steps from 0 to 6 bits."""
    before, after = np.ones((2, len(data)), "u1")
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view("u1")
        before[lag:] += same
        after[:-lag] += same
    change = _GAINS[before]
    change[WINDOW:] -= _GAINS[after[:-WINDOW]]
    sums = np.cumsum(change)[WINDOW - 1 :]
    return (BINS - 1 - sums * (BINS - 1) // _SUMS[-1]).astype("u1")


def _parts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as one run of bytes, with the text and the last window of each part. Texts
    under a window's length are filled up with zeros; empty texts have no part."""
    parts = [(n, text[at : at + PART_BYTES].ljust(WINDOW, b"\0")) for n, text in enumerate(texts) for at in range(0, len(text), PART_BYTES)]
    data = np.frombuffer(b"".join(part for _, part in parts), "u1")
    return data, np.array([n for n, _ in parts], "i8"), np.cumsum([len(part) for _, part in parts], dtype="i8")


def _within(count: int, ends: np.ndarray) -> np.ndarray:
    """Which windows lie in one part."""
    inside = np.ones(count, bool)
    for end in ends[:-1].tolist():
        inside[end - WINDOW + 1 : end] = False
    return inside


def entropy_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many of the corpus's windows have each entropy; 256 sums reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, "i8")
        for group in text_groups(batches):
            data, _, ends = _parts([text for (text,) in group])
            if len(data):
                bins = entropy_bins(data)
                total += np.bincount(bins[_within(len(bins), ends)], minlength=BINS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BINS)), pa.array(total)], ["bin", "windows"])

    total = np.zeros(BINS, "i8")
    counted = docs.select(F.encode(F.coalesce(text_col, F.lit("")), "UTF-8")).mapInArrow(count, "bin long, windows long")
    for row in counted.groupBy("bin").agg(F.sum("windows").alias("windows")).collect():
        total[row["bin"]] = row["windows"]
    return total


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank of each entropy step: rarest first, plain windows after all others."""
    plain = np.arange(BINS) < PLAIN / 6 * BINS
    ranks = np.empty(BINS, "i8")
    ranks[np.lexsort((counts, plain))] = np.arange(BINS)
    return ranks


def _features(texts: list[bytes], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every feature, in order."""
    data, owner, ends = _parts(texts)
    if not len(data):
        return np.empty(0, "i8"), np.empty(0, "u8")
    bins = entropy_bins(data)
    count = len(bins)
    keys = ranks[bins] * (1 << 40) + np.arange(count)
    keys[~_within(count, ends)] = 1 << 60
    least = np.concatenate([np.full(WINDOW - 1, 1 << 60), keys, np.full(WINDOW - 1, 1 << 60)])
    for step in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-step], least[step:])
    popular = np.bincount(least[least < 1 << 60] & ((1 << 40) - 1), minlength=count)
    chosen = np.flatnonzero(popular >= POPULAR)
    words = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen].view("<u8")
    mixed = np.zeros(len(chosen), "u8")
    for word in words.T:
        mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return owner[np.searchsorted(ends, chosen, "right")], mixed


def digests(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """Each text's chain of filters, a row of 256 bytes each. Empty texts have none."""
    owner, mixed = _features(texts, ranks)
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    chain = (np.arange(len(owner)) - first[owner]) // FILTER_FEATURES
    lengths = -(-np.diff(first) // FILTER_FEATURES)
    starts = np.append(0, np.cumsum(lengths))
    bits = np.zeros((starts[-1], FILTER_BITS), bool)
    for n in range(HASHES):
        bits[starts[owner] + chain, (mixed >> np.uint64(11 * n)) & np.uint64(FILTER_BITS - 1)] = True
    filters = np.packbits(bits, axis=1)
    return [filters[a:b] for a, b in zip(starts, starts[1:])]


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """0 (no more alike than chance) to 1: the mean, over the shorter chain, of each
    filter's best overlap with the other chain, beyond chance and against the most possible."""
    if len(left) > len(right):
        left, right = right, left
    if not len(left):
        return float(len(right) == 0)
    ones = [np.bitwise_count(side.view("u8")).sum(1).astype(float) for side in (left, right)]
    best = []
    for row, own in zip(left.view("u8"), ones[0]):
        shared = np.bitwise_count(row & right.view("u8")).sum(1)
        most, chance = np.minimum(own, ones[1]), own * ones[1] / FILTER_BITS
        best.append(np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1).max())
    return float(np.mean(best))


def text_groups(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[list[tuple]]:
    """Rows in groups of about `size` bytes of their last column."""
    group, held = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            group.append(row)
            held += len(row[-1])
            if held >= size:
                yield group
                group, held = [], 0
    yield group


def _beside_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents in id ranges, sorted, each range followed by the next one's first document.

    The first range follows the last. Only one id per range reaches the driver.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    key = F.coalesce("id", F.lit(-(1 << 63)))
    cuts = keyed.agg(F.percentile_approx(key, [n / parts for n in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    part = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<long>"), lambda cut: cut <= key))
    firsts = sorted(tuple(row) for row in keyed.groupBy(part.alias("part")).agg(F.min(key)).collect())
    guests = [F.when(key == first, F.struct(F.lit(firsts[n - 1][0]).alias("part"), F.lit(True).alias("guest"))) for n, (_, first) in enumerate(firsts)]
    places = F.array(F.struct(part.alias("part"), F.lit(False).alias("guest")), F.coalesce(*guests, F.lit(None)))
    placed = keyed.select("id", "text", F.explode(F.array_compact(places)).alias("place")).select("place.part", "place.guest", "id", "text")
    return placed.repartitionById(parts, "part").sortWithinPartitions("part", "guest", F.col("id").asc_nulls_first(), F.xxhash64("text"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's digest against those of an edited version and of the next document.

    The edited version has its last half (`n_chars // 2` code points) replaced by the start
    of the next document by id; after the last comes the first. Null texts are empty, null
    ids come first, rows of one id are told apart by a hash of their text. Returns the id,
    `n_chars`, `edited`, `fingerprint`, `edited_fingerprint` (hex), `near_edited`, `near_next`.
    """
    ranks = rarity_ranks(entropy_counts(docs, text_col))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[tuple] = []
        for group in text_groups(batches):
            rows = last + group
            last = rows[-1:]
            if len(rows) < 2:
                continue
            texts = [row[3] for row in rows]
            edited = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for text, after in zip(texts, texts[1:])]
            found = digests([text.encode() for text in texts + edited], ranks)
            own, changed = found[: len(texts)], found[len(texts) :]
            kept = [n for n, (row, after) in enumerate(zip(rows, rows[1:])) if not row[1] and row[0] == after[0]]
            values = {
                id_col: pa.array([rows[n][2] for n in kept], pa.int64()),
                "n_chars": pa.array([len(texts[n]) for n in kept], pa.int64()),
                "edited": pa.array([edited[n] for n in kept], pa.string()),
                "fingerprint": pa.array([own[n].tobytes().hex() for n in kept], pa.string()),
                "edited_fingerprint": pa.array([changed[n].tobytes().hex() for n in kept], pa.string()),
                "near_edited": pa.array([likeness(own[n], changed[n]) for n in kept], pa.float64()),
                "near_next": pa.array([likeness(own[n], own[n + 1]) for n in kept], pa.float64()),
            }
            yield pa.RecordBatch.from_pydict(values)

    schema = f"`{id_col}` long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _beside_next(docs, id_col, text_col).mapInArrow(compare, schema)
