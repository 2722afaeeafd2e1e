"""Removal of boilerplate lines by templates that recur across documents.

A fixed-depth tree sorts lines by their number of tokens and then by their leading tokens;
tokens that look like fields (numbers, dates, ids, addresses) count as variable. A line
with its fields left open is a template. Words are left open as well where the leaf agrees
on most of the others: a word that most of the leaf has at its place is fixed. The leading
tokens, which all lines of a leaf share, say nothing about that. As shares of the leaf
decide, more text of the same kind does not turn prose into templates.

Lines of a template that enough documents hold are boilerplate; the first of them stays. A
long line does not recur by chance, so it is boilerplate once two documents share it word
for word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.digests import text_groups

#: Leading tokens that lead to a leaf.
DEPTH = 3
#: Documents that make a template recurring.
MIN_DOCS = 10
#: Least share of fixed tokens in a template. Of the words after the leading tokens, more than this share.
FIXED = 0.5
#: Share of a leaf that has a fixed word at its place.
AGREED = 0.5
#: Shorter lines recur by chance and are never boilerplate.
MIN_TOKENS = 4
#: Lines of so many tokens are boilerplate from the second document on that has them word for word.
LONG_TOKENS = 50
VARIABLE = "<*>"

_FIELD = re.compile(r"[0-9@]|://")


def parse(line: str) -> tuple[int, list[str]] | None:
    """The line's leaf, as a hash, and its tokens, variable ones replaced; None if short."""
    tokens = line.split()
    if len(tokens) < MIN_TOKENS:
        return None
    if _FIELD.search(line):
        tokens = [VARIABLE if _FIELD.search(token) else token for token in tokens]
    path = f"{len(tokens)}\0" + "\0".join(tokens[:DEPTH])
    return xxhash.xxh64_intdigest(path) - (1 << 63), tokens


def _leaf_counts(texts: DataFrame) -> DataFrame:
    """`leaf` and the number of documents with a line in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches):
            found: Counter[int] = Counter()
            for (text,) in group:
                found.update({parsed[0] for line in text.split("\n") if (parsed := parse(line))})
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], ["leaf", "docs"])

    return texts.select("text").mapInArrow(count, "leaf long, docs long").groupBy("leaf").agg(F.sum("docs").alias("docs"))


def _lines(texts: DataFrame) -> DataFrame:
    """`doc`, `mark`, `line` (number), `leaf` and `form` (the tokens, joined by spaces)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches):
            rows = []
            for doc, mark, text in group:
                for number, line in enumerate(text.split("\n")):
                    if parsed := parse(line):
                        rows.append((doc, mark, number, parsed[0], " ".join(parsed[1])))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64()] * 4 + [pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(*pair) for pair in zip(columns, kinds)], ["doc", "mark", "line", "leaf", "form"])

    return texts.select("doc", "mark", "text").mapInArrow(split, "doc long, mark long, line long, leaf long, form string")


def recurring_lines(texts: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """The lines (`doc`, `mark`, `line`, `template`) of all recurring templates."""
    leaves = _leaf_counts(texts).filter(F.col("docs") >= min_docs).select("leaf")
    lines = _lines(texts).join(leaves, "leaf").checkpoint()
    held = lines.select("leaf", "form", "doc", "mark").distinct().groupBy("leaf", "form").agg(F.count("*").alias("docs"))
    forms = held.withColumn("id", F.xxhash64("leaf", "form")).checkpoint()
    tokens = F.split("form", " ")
    words = forms.select("leaf", "id", "docs", F.posexplode(tokens).alias("place", "token")).filter((F.col("place") >= DEPTH) & (F.col("token") != VARIABLE))
    leaf_docs = forms.groupBy("leaf").agg(F.sum("docs").alias("all"))
    fixed = words.groupBy("leaf", "place", "token").agg(F.sum("docs").alias("seen")).join(leaf_docs, "leaf")
    fixed = fixed.filter(F.col("seen") >= AGREED * F.col("all")).select("leaf", "place", "token")
    agreed = words.join(fixed, ["leaf", "place", "token"]).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "token"))).alias("fixed"))
    is_word = lambda token: token != VARIABLE
    leading, later = F.size(F.filter(F.slice(tokens, 1, DEPTH), is_word)), F.size(F.filter(F.slice(tokens, DEPTH + 1, 1 << 30), is_word))
    count = F.coalesce(F.size("fixed"), F.lit(0))
    open_words = (count > FIXED * later) & (leading + count >= FIXED * F.size(tokens))
    template = F.when(open_words, F.xxhash64("leaf", F.to_json("fixed"))).when(leading + later >= FIXED * F.size(tokens), F.col("id"))
    formed = forms.join(agreed, "id", "left").select("leaf", "form", "docs", template.alias("template")).filter("template is not null")
    recurring = formed.groupBy("template").agg(F.sum("docs").alias("all")).filter(F.col("all") >= min_docs).select("template")
    return lines.join(formed.join(recurring, "template").select("leaf", "form", "template"), ["leaf", "form"]).select("doc", "mark", "line", "template")


def shared_long_lines(texts: DataFrame) -> DataFrame:
    """The long lines that several documents share, as `recurring_lines` returns them."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches):
            rows = []
            for doc, mark, text in group:
                for number, line in enumerate(text.split("\n")):
                    if len(tokens := line.split()) >= LONG_TOKENS:
                        rows.append((doc, mark, number, xxhash.xxh3_128_digest(" ".join(tokens))))
            columns = list(zip(*rows)) or [()] * 4
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(*pair) for pair in zip(columns, kinds)], ["doc", "mark", "line", "words"])

    lines = texts.select("doc", "mark", "text").mapInArrow(split, "doc long, mark long, line long, words binary").checkpoint()
    several = (F.min("doc") < F.max("doc")) | (F.min("mark") < F.max("mark"))
    shared = lines.groupBy("words").agg(several.alias("several")).filter("several").select("words")
    return lines.join(shared, "words").select("doc", "mark", "line", F.xxhash64("words").alias("template"))


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their boilerplate lines, all columns kept, and `dropped_lines`.

    A template's first line, by document id and place, stays, and so does the first of equal
    long lines, for which two documents are enough whatever `min_docs` is. Null texts stay null, short
    lines stay, and a document may end up empty. Rows that repeat id and text are treated
    alike. A column of the input named `dropped_lines` is replaced.
    """
    doc, mark = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))), F.xxhash64(text_col)
    texts = docs.select(doc.alias("doc"), mark.alias("mark"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = recurring_lines(texts, min_docs).union(shared_long_lines(texts)).distinct().checkpoint()
    first = found.groupBy("template").agg(F.min(F.struct("doc", "mark", "line")).alias("first"))
    again = found.join(first, "template").filter(F.struct("doc", "mark", "line") != F.col("first"))
    drops = again.groupBy("doc", "mark").agg(F.collect_set("line").alias("drops"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, drops: pd.Series) -> pd.Series:
        keep = lambda text, gone: "\n".join(line for number, line in enumerate(text.split("\n")) if number not in gone)
        return pd.Series([text if gone is None or text is None else keep(text, set(gone)) for text, gone in zip(texts, drops)], dtype=object)

    plain = docs.drop("dropped_lines")
    key = F.struct(doc.alias("doc"), mark.alias("mark"))
    joined = plain.select(F.struct(*[F.col(f"`{name}`") for name in plain.columns]).alias("row"), key.alias("key")).join(
        drops.select(F.struct("doc", "mark").alias("key"), "drops"), "key", "left"
    )
    columns = [F.col(f"row.`{name}`") if name != text_col else cut(F.col(f"row.`{name}`"), "drops").alias(name) for name in plain.columns]
    return joined.select(*columns, F.coalesce(F.size("drops"), F.lit(0)).alias("dropped_lines"))
