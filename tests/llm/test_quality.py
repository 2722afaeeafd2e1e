"""The quality model: accuracy on held-out rows, and odd tables."""

from __future__ import annotations

from zlib import crc32

from rows import ODD, documents

from tickerflow.llm.documents import document_quality
from tickerflow.llm.quality import quality_score, train_quality


def test_held_out_accuracy(spark, sf001):
    labels = {row["doc_id"]: row["quality"] for row in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = document_quality(spark, sf001).collect()
    assert all(row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0) for row in rows)
    assert all(row["predicted"] == (row["score"] >= 0.3) and 0 <= row["score"] <= 1 for row in rows)
    judged = [(row["score"], labels[row["doc_id"]]) for row in rows if row["held_out"] and labels.get(row["doc_id"]) is not None]
    good, bad = [score for score, label in judged if label], [score for score, label in judged if not label]
    assert sum(a > b for a in good for b in bad) >= 0.9 * len(good) * len(bad)
    assert sum((score >= 0.3) == label for score, label in judged) >= 0.85 * len(judged)


def test_odd_tables(spark):
    docs = documents(spark, ODD, quality="x", score="y")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (4, 1), (4, 0), (6, 1), (99, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0), labels.filter("quality = 1")):
        scores = [row[0] for row in docs.select(quality_score("text", train_quality(docs, known))).collect()]
        assert len(scores) == len(ODD)
        assert all(0 <= score <= 1 for score in scores)
