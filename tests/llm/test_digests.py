"""Digests: equal texts, likeness of edited copies, and the pairing with the next document."""

from __future__ import annotations

import numpy as np
from rows import ODD, documents, prose

from tickerflow.llm.digests import WINDOW, compare_with_edits, entropy_bins


def test_entropy_of_windows():
    data = np.frombuffer((prose(1, 60) + "a" * 100).encode(), "u1")
    for at, found in enumerate(entropy_bins(data)):
        shares = np.unique(data[at : at + WINDOW], return_counts=True)[1] / WINDOW
        assert abs(-(shares * np.log2(shares)).sum() / 6 * 255 - found) <= 1.01


def test_each_document_meets_the_next(spark):
    texts = [*ODD[:4], *ODD[6:], *[(n, prose(n // 2, 400)) for n in range(10, 40)]]
    rows = {row["doc_id"]: row for row in compare_with_edits(documents(spark, texts, part="x", guest="y")).collect()}
    assert len(rows) == len(texts)
    order = sorted(texts, key=lambda row: (row[0] is not None, row[0] or 0))
    for (doc, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after, row = text or "", after or "", rows[doc]
        half = len(text) // 2
        assert row["n_chars"] == len(text)
        assert row["edited"] == text[: len(text) - half] + after[:half]
        assert 0 <= row["near_edited"] <= 1
        assert (text != after) or row["near_next"] == 1
    copies = [(rows[n], rows[n + 1]) for n in range(10, 40, 2)]
    assert all(a["fingerprint"] == b["fingerprint"] for a, b in copies)
    assert np.mean([rows[n]["near_edited"] for n in range(11, 39, 2)]) > 0.3
    assert max(rows[n]["near_next"] for n in range(11, 39, 2)) < 0.2


def test_one_document_and_none(spark):
    assert compare_with_edits(documents(spark, [(1, "alone and short")])).first()["near_next"] == 1
    assert compare_with_edits(documents(spark, [(1, "x")]).limit(0)).count() == 0
