"""Small document tables that the tests build, with odd rows among plain ones."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "the river runs under old stone bridges while quiet boats drift past market towns and green hills every single morning".split()


def prose(seed: int, words: int) -> str:
    """Made-up prose: random words, some of them numbered, in lines."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) * pick.randrange(2) + "\n" * (pick.random() < 0.05) for _ in range(words))


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], **more: str) -> DataFrame:
    """A table of (doc_id, text) with further constant string columns."""
    names = ", ".join(f"`{name}` string" for name in more)
    return spark.createDataFrame([(*row, *more.values()) for row in texts], "doc_id long, text string" + (", " + names if names else "")).repartition(3)


#: Null and empty texts, white space, a null id, a repeated row, one very long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "text without an id"), (4, "twice"), (4, "twice"), (5, "é漢😀 \x00 end"), (6, "word " * 60_000)]


def times_encoded(rows: DataFrame) -> int:
    """How many times the query's plan hands the texts to a tokenizer."""
    return rows._jdf.queryExecution().executedPlan().toString().count("(coalesce(text#")
