"""Importance resampling against a plain version over all texts at once."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest
from rows import ODD, documents, prose

from tickerflow.llm import documents as jobs
from tickerflow.llm import resampling


def features(text: str, most_words: int, buckets: int) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    return [crc32(" ".join(words[at : at + size]).encode()) % buckets for size in range(1, most_words + 1) for at in range(len(words) - size + 1)]


def plain_resample(docs, target, percent, most_words, buckets, least_words, seed):
    own = [features(text, most_words, buckets) for _, text in docs]
    corpus, wanted = Counter(sum(own, [])), Counter(sum((features(text, most_words, buckets) for _, text in target), []))
    gain = lambda b: floor(1000 * log((wanted[b] + 1) * (corpus.total() + buckets) / ((corpus[b] + 1) * (wanted.total() + buckets))))
    rows = []
    for (doc, text), found in zip(docs, own):
        draw = (int(sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(map(gain, found))
        rows.append([doc, len(found), weight, weight + floor(-1000 * log(-log(draw))), len(features(text, 1, buckets))])
    long = sorted((row for row in rows if row[4] >= least_words), key=lambda row: (-row[3], row[0] is not None, row[0]))
    ranks = {id(row): rank for rank, row in enumerate(long[: percent * len(long) // 100], 1)}
    return [(*row[:4], ranks.get(id(row))) for row in rows]


@pytest.mark.parametrize("most_words", [1, 3])
def test_equals_the_plain_version(spark, monkeypatch, most_words):
    monkeypatch.setattr(resampling, "GROUP_BYTES", 10_000)
    docs = [*ODD, *[(n, prose(n, n)) for n in range(10, 200)], (200, "É 漢字 d0 0x <b>Twice</b> twice")]
    target = [(n, prose(n, 40).upper() + " towns") for n in range(5)] + [(9, None)]
    settings = dict(percent=30, most_words=most_words, buckets=500, least_words=20, seed=7)
    found = resampling.resample(documents(spark, docs, weight="x", rank="y"), documents(spark, target), **settings).collect()
    order = lambda row: [(value is None, value or 0) for value in row]
    assert sorted(map(tuple, found), key=order) == sorted(plain_resample(docs, target, **settings), key=order)


def test_empty_tables(spark):
    docs = documents(spark, [(1, prose(1, 30)), (2, "short")])
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert {(row["doc_id"], row["rank"]) for row in resampling.resample(docs, docs.limit(0), percent=100).collect()} == {(1, 1), (2, None)}


def test_job_reads_documents_and_benchmark(spark, tmp_path):
    docs, target = [(n, prose(n, 30)) for n in range(40)], [(1, prose(3, 30))]
    documents(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, target).write.parquet(f"{tmp_path}/benchmark.parquet")
    found = jobs.target_like_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_resample(docs, target, 10, 1, 10_000, 20, 2024), key=lambda row: row[0])
