"""Jobs over the landed document and vector tables of a folder."""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickerflow.llm.byte_bpe import ByteBpe
from tickerflow.llm.digests import compare_with_edits
from tickerflow.llm.infilling import infill_examples, restored_text
from tickerflow.llm.nearest import top_products
from tickerflow.llm.packing import pack
from tickerflow.llm.private_data import KINDS, find_private_data, labelled_lines, train
from tickerflow.llm.quality import held_out, quality_score, train_quality
from tickerflow.llm.repeats import remove_repeats
from tickerflow.llm.resampling import resample
from tickerflow.llm.sentence_pieces import SentencePieces
from tickerflow.llm.simhash import near_duplicates
from tickerflow.llm.templates import drop_recurring_lines
from tickerflow.llm.tokens import share_tokenizer, word_tokens
from tickerflow.llm.training_order import token_sequences, write_training_order
from tickerflow.session import new_work_dir

BYTE_RANKS, WORD_TOKENIZER, PIECE_MODEL = "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
#: Id that ends each document.
END_ID = 0
GOOD_SCORE = 0.3
ORDER_KEY = 20240229


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in each document, by rule and with the field."""

    @F.pandas_udf(StringType())
    def listed(spans: pd.Series) -> pd.Series:
        return pd.Series([",".join(f"{span['kind']}:{span['start']}:{span['end']}" for span in each) for each in spans], dtype=object)

    found = _read(spark, folder, "documents").select("doc_id", find_private_data(F.col("text"), train(labelled_lines(spark))).alias("found"))
    counts = [F.expr(f"cast(size(filter(found.base, span -> span.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("found.base").cast("binary"), 256).alias("base_sha256"), listed("found.spans").alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document and of an edited copy, with their likeness."""
    found = compare_with_edits(_read(spark, folder, "documents"))
    return found.withColumn("edited_sha256", F.sha2(F.encode("edited", "UTF-8"), 256)).drop("edited")


def byte_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's byte-level token ids and what they decode to, as digests."""
    bpe = ByteBpe(spark, _tokenizer(BYTE_RANKS, tokenizers))
    return _token_digests(_read(spark, folder, "documents").select("doc_id", bpe.round_trip(F.col("text")).alias("made")))


def _token_digests(docs: DataFrame) -> DataFrame:
    """Number of ids and digests of them and of the decoded text, from `made` by a tokenizer."""
    return docs.select(
        "doc_id",
        (F.length("made.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2(F.encode("made.listed", "UTF-8"), 256).alias("ids_sha256"),
        F.sha2(F.encode("made.decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Packs documents' tokens into training sequences; only longer ones are cut.

    Returns the id and, per piece: `piece`, `start`, `length`, `ids_crc32`, `sequence_id`
    and `offset`. A null or empty text is one piece that holds only the end id.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def pieces(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with word_tokens(shared.value) as encoder:
            for batch in texts:
                rows = []
                for ids in encoder.encode(batch.tolist()):
                    ids = np.append(ids, np.array([END_ID], "<u4"))
                    cuts = [(at, ids[at : at + SEQUENCE_TOKENS]) for at in range(0, len(ids), SEQUENCE_TOKENS)]
                    rows.append([{"piece": n, "start": at, "length": len(part), "ids_crc32": crc32(part.tobytes())} for n, (at, part) in enumerate(cuts)])
                yield pd.Series(rows, dtype=object)

    cut = docs.select("doc_id", pieces(F.coalesce("text", F.lit(""))).alias("pieces")).select("doc_id", F.inline("pieces"))
    return pack(cut.checkpoint(), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as can be."""
    return pack_documents(_read(spark, folder, "documents"), _tokenizer(WORD_TOKENIZER, tokenizers))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group it is linked to."""
    found = near_duplicates(_read(spark, folder, "documents"), shingle_words=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def training_order(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents' tokens as shards in training order; returns each slot's place."""
    work = new_work_dir(spark, "training-order")
    sequences = token_sequences(_read(spark, folder, "documents"), _tokenizer(WORD_TOKENIZER, tokenizers), SEQUENCE_TOKENS, END_ID)
    sequences.write.option("compression", "none").parquet(f"{work}/sequences")
    return write_training_order(spark.read.parquet(f"{work}/sequences"), f"{work}/shards", SEQUENCE_TOKENS, ORDER_KEY)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score by a model that has not seen the held-out fifth."""
    docs = _read(spark, folder, "documents")
    model = train_quality(docs, _read(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector."""
    return top_products(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps without passages of 100 bytes that occur earlier."""
    found = remove_repeats(_read(spark, folder, "documents"), 100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines whose template recurs in many of them."""
    return drop_recurring_lines(_read(spark, folder, "documents"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents by likeness to the benchmark's texts and draws a tenth of them."""
    return resample(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), percent=10)


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as a fill-in-the-middle example, with digests of it and of the text restored from it."""
    made = _read(spark, folder, "documents").select("doc_id", infill_examples(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return made.withColumn("output_sha256", digest("output")).withColumn("restored_sha256", digest(restored_text(F.col("output"), F.col("form")))).drop("output")


def piece_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's SentencePiece ids and what they decode to, as digests."""
    pieces = SentencePieces(spark, _tokenizer(PIECE_MODEL, tokenizers))
    return _token_digests(_read(spark, folder, "documents").select("doc_id", pieces.round_trip(F.col("text")).alias("made")))
