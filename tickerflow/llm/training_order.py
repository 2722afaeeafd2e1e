"""Token sequences in training order, in fixed-stride shards for sequential reads.

Texts become one stream of token ids per task, cut into sequences of equal length. A keyed
Feistel permutation gives every sequence its slot in the training order, so the order needs
no sort key, no shuffle buffer and no stored list. Slots are dealt to shards by range, and
each slot lies at a fixed place: a reader resumes from a slot number alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickerflow.llm.digests import text_groups
from tickerflow.llm.tokens import share_tokenizer, word_tokens

ROUNDS = 4
SHARD_SLOTS = 4096


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of range(size), for any of its members.

    A Feistel network permutes the next even power of two; whatever falls outside the
    range walks on along its cycle until it is inside again.
    """
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out, outside = index.astype("u8"), np.ones(len(index), bool)
    while outside.any():
        left, right = out[outside] >> np.uint64(half), out[outside] & low
        for turn in range(ROUNDS):
            mixed = (right + np.uint64((key * ROUNDS + turn) % (1 << 64))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & low)
        out[outside] = left << np.uint64(half) | right
        outside = out >= size
    return out.astype("i8")


def slot_of(index: Column, size: int, key: int) -> Column:
    """The slot of a sequence number below `size`."""
    return F.pandas_udf(lambda numbers: pd.Series(permute(numbers.to_numpy(), size, key)), LongType())(index)


def token_sequences(docs: DataFrame, tokenizer: str, length: int, end_id: int = 0, text_col: str = "text") -> DataFrame:
    """All texts' ids, each text followed by `end_id`, as sequences of `length` ids.

    Returns `part`, `number` (from 0 in each part), `size` (ids; only a part's last may be
    shorter) and `ids` (compressed 16-bit numbers). Null texts are empty.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(3).compress
        with word_tokens(shared.value) as encoder:
            part, number, rest = TaskContext.get().partitionId(), 0, np.empty(0, "<u2")
            for group in _with_end(text_groups(batches)):
                if group is not None:
                    pieces = [rest]
                    for ids in encoder.encode([text for (text,) in group]):
                        if ids.max(initial=0) > 0xFFFF:
                            raise ValueError("ids beyond 65,535 do not fit the shards")
                        pieces += [ids.astype("<u2"), np.array([end_id], "<u2")]
                    rest = np.concatenate(pieces)
                until = len(rest) // length * length if group is not None else len(rest)
                rows = [rest[at : at + length] for at in range(0, until, length)]
                rest = rest[until:]
                columns = [[part] * len(rows), range(number, number + len(rows)), map(len, rows), [squeeze(ids.tobytes()) for ids in rows]]
                number += len(rows)
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(columns, kinds)], ["part", "number", "size", "ids"])

    return docs.select(F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(cut, "part long, number long, size long, ids binary")


def _with_end(groups: Iterator[list]) -> Iterator[list | None]:
    yield from groups
    yield None


def write_training_order(sequences: DataFrame, folder: str, length: int, key: int, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """Writes all sequences to shards in `folder`, which all machines must reach.

    A shard holds `shard_slots` slots of `length` 16-bit ids, short ones filled with zeros.
    All shards are written on return, which gives one row per sequence: `slot`, `shard` (file name), `position` (byte), `size`
    (ids) and `crc32` of the ids. Nothing is written for an empty table. `sequences` is read
    twice and must be stored: a written table or a checkpoint.
    """
    parts = sequences.groupBy("part").agg(F.count("*").alias("rows")).orderBy("part").collect()
    size, starts = 0, []
    for part in parts:  # one row per task that made sequences
        starts.append((part["part"], size))
        size += part["rows"]
    offsets = sequences.sparkSession.createDataFrame(starts, "part long, first long")
    placed = sequences.join(F.broadcast(offsets), "part").select(slot_of(F.col("first") + F.col("number"), size, key).alias("slot"), "size", "ids")
    ranged = placed.withColumn("shard", F.floor(F.col("slot") / shard_slots)).repartitionByRange("shard").sortWithinPartitions("slot")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(root)
        open_, file, name, temporary = None, None, "", ""
        expand = zstandard.ZstdDecompressor().decompress

        def close() -> None:
            """A shard appears whole or not at all, also when two attempts write it."""
            if file is not None:
                file.close()
                store.move(temporary, f"{root}/{name}")

        for batch in batches:
            rows = []
            for slot, count, ids, shard in zip(*(column.to_pylist() for column in batch.columns)):
                if shard != open_:
                    close()
                    open_, name = shard, f"shard-{shard:08d}.bin"
                    temporary = f"{root}/.{name}-{uuid.uuid4().hex}"
                    file = store.open_output_stream(temporary)
                data = expand(ids)
                file.write(data.ljust(2 * length, b"\0"))
                rows.append({"slot": slot, "shard": name, "position": slot % shard_slots * 2 * length, "size": count, "crc32": crc32(data)})
            yield pa.RecordBatch.from_pylist(rows)
        close()

    return ranged.mapInArrow(write, "slot long, shard string, position long, size long, crc32 long").checkpoint()


def read_slots(folder: str, first: int, count: int, length: int, shard_slots: int = SHARD_SLOTS) -> Iterator[np.ndarray]:
    """The sequences of `count` slots from `first` on, one by one, fewer at the end."""
    store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    for shard in range(first // shard_slots, (first + count - 1) // shard_slots + 1):
        path = f"{root}/shard-{shard:08d}.bin"
        if store.get_file_info(path).type == fs.FileType.NotFound:
            return
        with store.open_input_file(path) as file:
            start = max(first - shard * shard_slots, 0)
            file.seek(start * 2 * length)
            for _ in range(start, min(shard_slots, first + count - shard * shard_slots)):
                data = file.read(2 * length)
                if not data:
                    return
                yield np.frombuffer(data, "<u2")
