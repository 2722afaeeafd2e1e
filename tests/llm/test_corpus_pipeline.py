"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

from rows import documents, prose

from corpus_pipeline import keep_one_of_each


def test_different_texts_with_one_id_stay(spark):
    one, two, three = (prose(n, 200) for n in range(3))
    texts = [(1, one), (1, two), (1, two), (2, one), (3, three), (4, three), (None, one)]
    rows = keep_one_of_each(spark, documents(spark, texts, name="x"), "").collect()
    assert sorted((row["doc_id"] or 0, row["text"], row["name"]) for row in rows) == sorted([(0, one, "x"), (1, one, "x"), (1, two, "x"), (3, three, "x")])
