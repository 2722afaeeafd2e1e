"""Highest inner products against all products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tickerflow.llm import nearest


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_ROWS", 7)
    monkeypatch.setattr(nearest, "CANDIDATE_ROWS", 50)
    pick = np.random.default_rng(4)
    vectors = np.round(pick.normal(size=(400, 9)), 1)  # coarse, so that scores tie
    vectors[30:60] = vectors[0]
    rows = [(n, vector.tolist(), "x") for n, vector in enumerate(vectors)]
    odd = [(1000, None, "x"), (1050, [float("nan")] * 9, "x"), (1100, [None] * 9, "x"), (None, [9.0] * 9, "x"), (1150, [], "x"), (1200, [1.0, 2.0], "x")]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, score string")
    found = {(row["query_id"], row["rank"]): (row["vec_id"], row["score"]) for row in nearest.top_products(table, F.col("vec_id") % 20 == 0, 5).collect()}
    whole = np.floor(vectors.astype("f4").astype("f8") * 256).astype(int)
    expected = {}
    for query in range(0, 400, 20):
        scores = whole @ whole[query]
        order = [n for n in np.lexsort((np.arange(400), -scores)) if n != query][:5]
        expected |= {(query, rank): (n, scores[n]) for rank, n in enumerate(order, 1)}
    assert found == expected


def test_fewer_candidates_than_asked(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-3.0])], "vec_id long, embedding array<double>")
    assert [(row["vec_id"], row["score"]) for row in nearest.top_products(table, F.col("vec_id") == 0, 5).orderBy("rank").collect()] == [(1, 131072), (2, -196608)]
    assert nearest.top_products(table.limit(0), F.lit(True), 5).count() == 0
    assert nearest.top_products(table.limit(1), F.lit(True), 5).count() == 0
