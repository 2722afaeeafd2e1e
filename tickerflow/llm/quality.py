"""Text quality by a linear model over n-gram indicators scaled by naive Bayes.

Each hashed byte n-gram that occurs in a text counts once, scaled by the log ratio of how
often the two classes show it. A support vector machine with hinge loss is fitted to these
by dual coordinate descent, and a logistic curve turns its margin into a score.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

GRAM, BUCKETS = 3, 1 << 16
#: Labelled rows per class that a model is fitted to; more do not help and cost driver memory.
CLASS_ROWS = 3000


def indicators(text: str) -> np.ndarray:
    """The distinct hashed 3-grams of the whole text's bytes, as bucket numbers, and one of
    the first eleven buckets for the share of word pairs that repeat one word."""
    data = np.frombuffer(b"\n" + text.encode() + b"\n", "u1").astype("u4")
    found = np.zeros(BUCKETS, bool)
    grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    found[(grams * np.uint32(2654435761)) >> np.uint32(16)] = True
    words = text.split()
    found[:11] = False
    found[10 * sum(map(eq, words, words[1:])) // max(1, len(words))] = True
    return np.flatnonzero(found).astype("u2")


@dataclass
class QualityModel:
    """Weight per bucket, scaled by class ratios; the curve from margin to score."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, text: str) -> float:
        found = indicators(text)
        return float(self.weights[found].sum() / np.sqrt(max(1, len(found))) + self.bias)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(text) + self.shift, -50, 50))))


def fit(texts: list[np.ndarray], good: np.ndarray, passes: int = 20, cost: float = 1.0, smooth: float = 1.0) -> QualityModel:
    """Fits to texts given as indicators. With one class only, every score is that class's;
    with no rows, 0.5."""
    if not good.any() or good.all():
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0, (10.0 if good.any() else -10.0) if len(good) else 0.0)
    counts = np.full((2, BUCKETS), smooth)
    for found, label in zip(texts, good.astype(int)):
        counts[label, found] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    rows = [ratios[found] / np.sqrt(max(1, len(found))) for found in texts]
    norms = np.array([row @ row + 1 for row in rows])
    signs = np.where(good, 1.0, -1.0)
    weights, bias, duals = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(passes):
        for n in order.permutation(len(rows)).tolist():
            found, row = texts[n], rows[n]
            slack = signs[n] * (weights[found] @ row + bias) - 1
            dual = min(max(duals[n] - slack / norms[n], 0.0), cost)
            if dual != duals[n]:
                step = (dual - duals[n]) * signs[n]
                weights[found] += step * row
                bias += step
                duals[n] = dual
    margins = np.array([weights[found] @ row for found, row in zip(texts, rows)]) + bias
    return QualityModel(weights * ratios, bias, *_curve(margins, good))


def _curve(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the margins best, by Newton steps."""
    known = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs, curve = np.stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(curve @ inputs, -30, 30)))
        bend = (inputs * (guess * (1 - guess) + 1e-9)) @ inputs.T + 1e-6 * np.eye(2)
        curve += np.clip(np.linalg.solve(bend, inputs @ (known - guess)), -2, 2)
    return float(curve[0]), float(curve[1])


def held_out(doc_id: Column) -> Column:
    """One document in five, which no model learns from. A null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train_quality(docs: DataFrame, labels: DataFrame, class_rows: int = CLASS_ROWS) -> QualityModel:
    """Learns `labels.quality` (1 is good) from documents that are not held out.

    At most `class_rows` rows of each class are used, chosen by a hash of the id. Null
    labels are left out; an id labelled both ways counts as 0.
    """
    marked = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    marked = marked.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    pick = lambda value: marked.filter(F.col("quality") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(class_rows)
    chosen = pick(0).union(pick(1))
    find = F.pandas_udf(lambda texts: texts.map(lambda text: indicators(text).tobytes()), "binary")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("doc_id", "quality", find("text").alias("found")).toPandas().sort_values(["doc_id", "found"])
    return fit([np.frombuffer(found, "u2") for found in rows["found"]], rows["quality"].to_numpy() == 1)


def quality_score(text: Column, model: QualityModel) -> Column:
    """0 (poor) to 1 (good) for the whole text. Null counts as empty."""
    shared = F.pandas_udf(lambda texts: pd.Series([model.score(text) for text in texts], dtype=float), DoubleType())
    return shared(F.coalesce(text, F.lit("")))
