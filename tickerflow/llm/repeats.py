"""Removal of passages that occur earlier in the corpus, exact to the byte.

A byte goes if a string of `length` bytes that covers it also starts earlier. Every such
string has an anchor: of the 32-byte pieces in it, the one with the smallest hash. Equal
strings have equal anchors, so only strings round equal anchors need comparing.

1. The strings round one anchor overlap; together they form its stretch. A stretch that
   occurs earlier as a whole is covered whole, which settles the inside of long repeats.
2. Where one anchor has different stretches (at the ends of a repeat, round an edit), the
   first copy of each is taken apart and its strings are compared one by one. They travel as
   sections of text: the strings whose anchor lies at about the same place, which also share
   the text next to it. So a common phrase in many surroundings is spread over many tasks.

Tasks first compare their own rows and send on the earliest of each kind only, so copies
of a passage never meet in one task however common it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 32
#: Rows that a task compares at a time before it sends the rest on.
GROUP_ROWS = 1_000_000
#: Texts are searched in parts of so many bytes, each with the start of the next.
PART = 1 << 23
#: A stretch is sent in so many sections at most.
SECTIONS = 3
NAMES = ["anchor", "hash", "doc", "mark", "start", "size"]
SCHEMA = "anchor long, hash long, doc long, mark long, start long, size long"
SECTION_SCHEMA = "anchor long, doc long, mark long, start long, data binary"


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each 32-byte piece, built from halves."""
    found, step = (data + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while step < PIECE:
        right = found[step:]
        found = (found[:-step] ^ (right >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + right * np.uint64(0x94D049BB133111EB)
        step *= 2
    return found ^ (found >> np.uint64(32))


def stretches(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The anchors of all strings of `length` bytes: hash, start of the first string and
    number of strings of each."""
    pieces = length - PIECE + 1
    for at in range(0, max(1, len(text) - length + 1), PART):
        data = np.frombuffer(text[at : at + PART + length - 1], "u1").astype("u8")
        if len(data) < length:
            return
        hashes = piece_hashes(data)
        least = (hashes & ~np.uint64((1 << 24) - 1)) | np.arange(len(hashes), dtype="u8")
        step = 1
        while 2 * step <= pieces:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        least = np.minimum(least[: len(least) - (pieces - step)], least[pieces - step :])
        anchors = (least & np.uint64((1 << 24) - 1)).astype("i8")
        first = np.append(0, np.flatnonzero(np.diff(anchors)) + 1)
        yield hashes[anchors[first]].view("i8"), first + at, np.diff(np.append(first, len(anchors)))


def _runs(rows: np.ndarray) -> np.ndarray:
    """Covered rows of sorted documents, with what overlaps or touches joined to one row."""
    rows = rows[:, np.lexsort((rows[4], rows[3], rows[2]))]
    if not rows.shape[1]:
        return rows
    ends = rows[4] + rows[5]
    new = np.ones(len(ends), bool)
    new[1:] = (rows[2, 1:] != rows[2, :-1]) | (rows[3, 1:] != rows[3, :-1]) | (rows[4, 1:] > ends[:-1])
    first = np.flatnonzero(new)
    out = rows[:, first]
    out[5] = -(np.maximum.reduceat(ends, first) - out[4])
    out[0] = out[2] * 1_000_003 + out[4]  # covered rows need no company: any place will do
    return out


def _again(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted rows, each place of a document once however often the input repeats the
    document, and which of them have the anchor and hash of the row before."""
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:5, 1:] != rows[:5, :-1]).any(axis=0)
    rows = rows[:, new]
    again = np.zeros(rows.shape[1], bool)
    again[1:] = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] == rows[1, :-1])
    return rows, again


def _batch(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in rows], NAMES)


def _earliest(groups: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The earliest row of each hash among a task's rows; the others, as covered."""

    def settle(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = rows[:, np.lexsort((rows[4], rows[3], rows[2], rows[1], rows[0]))]
        rows, again = _again(rows)
        yield _batch(rows[:, ~again])
        yield _batch(_runs(rows[:, again]))

    held, count = [], 0
    for rows in groups:
        held.append(rows)
        count += rows.shape[1]
        if count >= GROUP_ROWS:
            yield from settle(np.concatenate(held, axis=1))
            held, count = [], 0
    if held:
        yield from settle(np.concatenate(held, axis=1))


def _compare(rows: DataFrame) -> DataFrame:
    """Compares rows whose anchors have been brought together. `size` below 0 means covered. Of the rest, first copies
    whose anchor has another hash as well are returned with their size."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.empty((6, 0), "i8")  # the first copy in hand, and before it that of another hash
        for batch in _with_end(batches):
            rows = np.empty((6, 0), "i8") if batch is None else np.stack([column.to_numpy() for column in batch.columns])
            settled = rows[5] < 0
            yield _batch(rows[:, settled])
            rows = np.concatenate([last, rows[:, ~settled]], axis=1)
            if not rows.shape[1]:
                continue
            rows, again = _again(rows)
            yield _batch(_runs(rows[:, again]))
            firsts = rows[:, ~again]
            same = firsts[0, 1:] == firsts[0, :-1]
            shared = np.append(False, same) | np.append(same, False)
            known = min(last.shape[1], 2) - 1  # rows before this one were returned before
            until = firsts.shape[1] - (batch is not None)
            part = slice(max(known, 0), until)
            yield _batch(firsts[:, part][:, shared[part]])
            last = firsts[:, -2:]

    return rows.sortWithinPartitions(*NAMES[:5]).mapInArrow(compare, SCHEMA)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`doc` and `mark`, part of a hash of the text, name a document. Neither can be null, so
    that joins add no filters and share one shuffle of the texts."""
    data = F.encode(F.coalesce(text_col, F.lit("")), "UTF-8")
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64(text_col).bitwiseAND(F.lit((1 << 16) - 1)).alias("mark"), data.alias("data"))


def _signed(hashes: list[int]) -> np.ndarray:
    return np.array(hashes, "u8").view("i8")


def _sections(data: bytes, opened: list[dict], length: int) -> Iterator[tuple[int, int, bytes]]:
    """Stretches of one document, cut up: a hash of what the strings of a section share, the
    section's start and its text."""
    width = -(-(length - PIECE + 1) // SECTIONS)
    for rows in batched(opened, 4096):
        anchor, start, size = (np.array([row[name] for row in rows]) for name in ("anchor", "start", "size"))
        joined = b"".join([data[row["start"] : row["start"] + row["size"]] for row in rows])
        found = piece_hashes(np.frombuffer(joined, "u1").astype("u8")).view("i8")
        hits = np.flatnonzero(found == np.repeat(anchor, size)[: len(found)])
        begins = np.cumsum(size) - size
        row, first = np.unique(np.searchsorted(begins, hits, "right") - 1, return_index=True)
        place = start + hits[first] - begins[row]  # of each anchor in the document
        for near in range(0, length - PIECE + 1, width):
            far = min(near + width, length - PIECE + 1) - 1
            low, high = np.maximum(start, place - far), np.minimum(start + size - length, place - near)
            some = low <= high
            for a, b, at in zip(low[some].tolist(), high[some].tolist(), place[some].tolist()):
                yield xxhash.xxh3_64_intdigest(data[at - near : at - far + length], far), a, data[a : b + length]


def repeated_runs(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Covered runs (`doc`, `mark`, `start`, `size`), which may overlap. Length: 32 at least."""
    texts = _texts(docs, id_col, text_col)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for doc, mark, data in zip(*(column.to_pylist() for column in batch.columns)):
                for anchor, start, count in stretches(data, length):
                    size = count + length - 1
                    hashes = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), (start + size).tolist())]
                    yield np.stack([anchor, _signed(hashes), np.full(len(start), doc), np.full(len(start), mark), start, size])

    def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, mark, data, opened in zip(*(column.to_pylist() for column in batch.columns)):
                for some in batched(_sections(data, opened, length), 10_000):
                    key, start, text = zip(*some)
                    columns = [_signed(key), np.full(len(key), doc), np.full(len(key), mark), start, text]
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["anchor", "doc", "mark", "start", "data"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            *places, texts = batch.columns
            texts = texts.to_pylist()
            count = np.array([len(text) - length + 1 for text in texts], "i8")
            hashes = [xxhash.xxh3_64_intdigest(text[a : a + length]) for text, n in zip(texts, count.tolist()) for a in range(n)]
            anchor, doc, mark, start = (np.repeat(column.to_numpy(), count) for column in places)
            start = start + np.arange(len(start)) - np.repeat(np.cumsum(count) - count, count)
            yield np.stack([anchor, _signed(hashes), doc, mark, start, np.full(len(start), length)])

    found = _compare(texts.mapInArrow(lambda batches: _earliest(whole(batches)), SCHEMA).repartition("anchor")).checkpoint()
    opened = found.filter("size > 0").groupBy("doc", "mark").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("opened"))
    cut = texts.join(opened, ["doc", "mark"]).select("doc", "mark", "data", "opened").mapInArrow(sections, SECTION_SCHEMA)
    apart = _compare(cut.repartition("anchor").mapInArrow(lambda batches: _earliest(strings(batches)), SCHEMA))
    return found.union(apart).filter("size < 0").select("doc", "mark", "start", (-F.col("size")).alias("size"))


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id, `n_bytes`, `n_removed`, `n_spans` (removed runs) and `kept`, the
    remaining bytes, which may end inside a character.

    Null texts are empty; a null id comes before all others. Rows that repeat both id and
    text count as one document, and each of them gets its result.
    """
    runs = repeated_runs(docs, length, id_col, text_col)
    cuts = runs.groupBy("doc", "mark").agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("cuts"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        rows = []
        for data, found in zip(texts, cuts):
            parts, end, spans = [], 0, 0
            for one in found if found is not None else ():
                start, stop = one["start"], one["start"] + one["size"]
                if start > end or not spans:
                    parts.append(data[end:start])
                    spans += 1
                end = max(end, stop)
            kept = b"".join([*parts, data[end:]])
            rows.append((len(data) - len(kept), spans, kept))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    joined = _texts(docs, id_col, text_col).join(cuts, ["doc", "mark"], "left")
    result = joined.select("doc", F.length("data").cast("long").alias("n_bytes"), cut("data", "cuts").alias("cut"))
    doc = F.when(F.col("doc") > -(1 << 63), F.col("doc"))
    return result.select(doc.alias(id_col), "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept")
