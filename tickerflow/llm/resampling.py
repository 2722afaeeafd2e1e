"""Importance resampling: draws the documents that look most like a target text collection.

Word features are hashed into buckets and counted in the corpus and in the target. A
document's weight sums the log ratio of both shares over its features; adding Gumbel noise
and taking the highest scores is a weighted draw without replacement. Arrow kernels split
and number the words of a batch, so each distinct feature is hashed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands between words: ASCII characters other than letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of text that are split together.
GROUP_BYTES = 1 << 23


def _text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of about `GROUP_BYTES` together."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        held = ends[row - 1] if row else 0
        until = max(row + 1, int(np.searchsorted(ends, held + GROUP_BYTES, "right")))
        yield texts[row:until]
        row = until


def word_features(texts: pa.Array, most_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's number of words, and the text and bucket of each feature.

    Features are the runs of 1 to `most_words` consecutive words, joined by one space.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=BETWEEN_WORDS)
    encoded = pc.list_flatten(parts).dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), parts.value_lengths().to_numpy(zero_copy_only=False))
    names, word = encoded.dictionary.to_pylist(), encoded.indices.to_numpy(zero_copy_only=False).astype("i8")
    if "" in names:  # before a text's first word or after its last
        real = word != names.index("")
        owner, word = owner[real], word[real]
    runs, run_names, owners, found = word, names, [], []
    for size in range(1, most_words + 1):
        if size > 1:
            together = owner[size - 1 :] == owner[: len(owner) - size + 1]
            pairs = runs[: len(together)] * len(names) + word[size - 1 :]
            distinct, runs = np.unique(pairs, return_inverse=True)
            run_names = [f"{run_names[pair // len(names)]} {names[pair % len(names)]}" for pair in distinct.tolist()]
        hashed = np.array([crc32(name.encode()) % buckets for name in run_names], "i8")
        inside = slice(None) if size == 1 else together
        owners.append(owner[: len(runs)][inside])
        found.append(hashed[runs][inside])
    return np.bincount(owner, minlength=len(texts)), np.concatenate(owners), np.concatenate(found)


def feature_counts(texts: DataFrame, text_col: str, most_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. One sum per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, "i8")
        for batch in batches:
            for part in _text_slices(batch.column(0)):
                total += np.bincount(word_features(part, most_words, buckets)[2], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "features"])

    counted = texts.select(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).mapInArrow(count, "bucket long, features long")
    total = np.zeros(buckets, "i8")
    for row in counted.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        total[row["bucket"]] = row["features"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus."""
    size, all_, wanted = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = lambda s, t: (t + 1) * (all_ + size) / ((s + 1) * (wanted + size))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], "i8")


def text_weights(text: Column, gains: np.ndarray, most_words: int) -> Column:
    """Struct of `n_words`, `n_features` and `weight`, the sum of the features' gains."""

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        done = []
        for part in _text_slices(texts):
            words, owner, bucket = word_features(part, most_words, len(gains))
            order = slice(None) if most_words == 1 else np.argsort(owner, kind="stable")
            count = np.bincount(owner, minlength=len(part))
            ends = np.cumsum(count)
            summed = np.append(0, np.cumsum(gains[bucket[order]]))
            done.append(pa.StructArray.from_arrays([pa.array(words), pa.array(count), pa.array(summed[ends] - summed[ends - count])], ["n_words", "n_features", "weight"]))
        return pa.concat_arrays(done)

    return weigh(F.coalesce(text, F.lit("")))


def rank_rows(rows: DataFrame, *order: Column) -> DataFrame:
    """Adds `rank`, from 1 in the given order, without bringing the rows into one task.

    Ranges of the order are sorted side by side; only their sizes reach the driver.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("rank", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("rank", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts, before = [], 0
    for number, size in sizes:
        starts.append((number, before - (number << 33) + 1))
        before += size
    shifts = rows.sparkSession.createDataFrame(starts, "part long, shift long")
    return placed.join(F.broadcast(shifts), part == F.col("part")).select(*[F.col(f"`{name}`") for name in rows.columns], (F.col("rank") + F.col("shift")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, most_words: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every document by likeness to the target's texts and draws `percent` of them.

    Returns the id, `n_features`, `weight`, `score` and `rank`: 1 for the first document
    drawn, null for those not drawn. Only documents of `least_words` or more are counted
    and drawn; ties go to the smaller id. A null or empty text has no features and weight 0.
    Rows without an id share one noise value and come first in ties; rows that repeat an id
    are documents of their own. Other columns are left out.
    """
    gains = bucket_gains(feature_counts(docs, text_col, most_words, buckets), feature_counts(target, text_col, most_words, buckets))
    key = F.col(f"`{id_col}`")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    found = docs.select(key.alias(id_col), noise.alias("noise"), text_weights(F.col(f"`{text_col}`"), gains, most_words).alias("found"))
    scored = found.select(f"`{id_col}`", "found.n_words", "found.n_features", "found.weight", (F.col("found.weight") + F.col("noise")).alias("score")).checkpoint()
    long = F.col("n_words") >= least_words
    wanted = percent * scored.filter(long).count() // 100
    ranked = rank_rows(scored.filter(long), F.desc("score"), F.asc_nulls_first(f"`{id_col}`"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.filter(~long), allowMissingColumns=True).drop("n_words")
