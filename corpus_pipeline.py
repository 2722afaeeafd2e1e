"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept. `run` writes every stage's result to the
session's shared folder, so a lost machine costs no more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.documents import GOOD_SCORE, WORD_TOKENIZER, pack_documents
from tickerflow.llm.private_data import labelled_lines, mask_private_data, train
from tickerflow.llm.quality import quality_score, train_quality
from tickerflow.llm.simhash import near_duplicates
from tickerflow.llm.templates import drop_recurring_lines
from tickerflow.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(quality_score(F.col("text"), model) >= GOOD_SCORE)


def _count_chars(docs: DataFrame) -> DataFrame:
    """The documents with `n_chars`, if they have it, counted anew."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines whose template recurs; `n_chars` is counted anew."""
    return _count_chars(drop_recurring_lines(docs).select(docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document, by id, of each group of near duplicates. Documents without an id stay.

    Different texts may have the same id, so id and text together name a document.
    """
    name = F.xxhash64("doc_id", "text")
    named = docs.filter("doc_id is not null").select(name.alias("name"), "doc_id", "text")
    groups = near_duplicates(named, shingle_words=4, radius=4, id_col="name").select("name", "component_id")
    members = groups.join(named.select("name", "doc_id"), "name")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "name")).alias("first")).select("first.name")
    kept = docs.filter("doc_id is not null").select(F.struct(*docs.columns).alias("row"), name.alias("name")).join(first, "name", "left_semi")
    return kept.dropDuplicates(["name"]).select("row.*").union(docs.filter("doc_id is null"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; `n_chars` is counted anew."""
    return _count_chars(docs.withColumn("text", mask_private_data(F.col("text"), train(labelled_lines(spark)))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs, work = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
