"""Packing: nothing lost, nothing overlaps, and few sequences."""

from __future__ import annotations

import os
import time
from collections import defaultdict
from zlib import crc32

import numpy as np
from rows import ODD, documents, prose
from tokenizers import Tokenizer

from tickerflow.llm.documents import pack_documents
from tickerflow.llm.packing import best_fit, improve, pack


def test_search_empties_bins():
    pick = np.random.default_rng(5)
    for _ in range(30):
        lengths = pick.integers(1, 60, 80)
        first = best_fit(lengths, 100)
        better = improve(lengths, first, 100)
        assert np.bincount(better, lengths).max() <= 100
        assert len(set(better.tolist())) <= len(set(first.tolist()))
    # Best-fit decreasing needs three bins here, though two are enough.
    lengths = np.array([44, 24, 24, 22, 21, 17, 8, 8, 8, 6, 6, 6, 6])
    assert len(set(improve(lengths, best_fit(lengths, 100), 100).tolist())) == 2


def test_many_short_pieces_end_soon():
    """A group of 70,000 pieces, all alike or of few lengths, as short documents make."""
    for lengths in (np.full(70_000, 30), np.random.default_rng(2).integers(5, 55, 70_000)):
        started = time.monotonic()
        bins = improve(lengths, best_fit(lengths, 2048), 2048)
        assert np.bincount(bins, lengths).max() <= 2048
        assert time.monotonic() - started < 20


def test_pieces_fill_sequences_without_gaps(spark):
    pick = np.random.default_rng(1)
    rows = [(n, int(size), "x") for n, size in enumerate(pick.integers(0, 101, 3000))] + [(None, None, "y")]
    pieces = spark.createDataFrame(rows, "id long, length long, offset string").checkpoint()
    packed = pack(pieces, 100, group_bins=500).collect()
    assert sorted((row["id"] is None, row["id"] or 0) for row in packed) == sorted((n is None, n or 0) for n, *_ in rows)
    bins = defaultdict(list)
    for row in packed:
        bins[row["sequence_id"]].append((row["offset"], row["length"] or 0))
    for parts in bins.values():
        parts.sort()
        assert [at for at, _ in parts] == np.cumsum([0, *[size for _, size in parts]])[:-1].tolist()
        assert sum(size for _, size in parts) <= 100
    assert len(bins) <= 1.03 * sum(size or 0 for _, size, _ in rows) / 100 + 1


def test_tokens_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    texts = [*ODD[:4], *ODD[6:], (7, "ΟΔΟΣ Σ é <|endoftext|>\x85don't A.B \x0b 12,5"), *[(n, prose(n, 900)) for n in range(10, 20)]]
    packed = pack_documents(documents(spark, texts, piece="x"), path).collect()
    for doc, text in texts:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((row for row in packed if row["doc_id"] == doc), key=lambda row: row["piece"])
        cuts = [ids[at : at + 2048] for at in range(0, len(ids), 2048)]
        assert [(row["piece"], row["start"], row["length"], row["ids_crc32"]) for row in own] == [(n, n * 2048, len(cut), crc32(cut.tobytes())) for n, cut in enumerate(cuts)]
    assert pack_documents(documents(spark, texts).limit(0), path).count() == 0
