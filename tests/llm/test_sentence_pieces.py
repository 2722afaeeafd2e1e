"""SentencePiece ids and texts against the library."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from rows import ODD, documents, prose, times_encoded
from sentencepiece import SentencePieceProcessor

from tickerflow.llm import documents as jobs
from tickerflow.llm.sentence_pieces import PieceTokenizer, SentencePieces

ALPHABETS = ("ab ", "aeiou th\n", "   a", "▁ ▁a", "éüñ漢字　  \n", "abcdefghijklmnopqrstuvwxyz ", "\n \t\r\x1c\x85\x00", " 😀 á", "aaaaab", "<0x> s/<s>", "ال أ")


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain(path):
    return SentencePieceProcessor(model_file=path)


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_random_texts_and_ids(path, plain):
    with open(path, "rb") as file:
        tokenizer = PieceTokenizer(file.read())
    pick = random.Random(1)
    texts = ["".join(pick.choices(letters, k=pick.randrange(60))) for letters in ALPHABETS for _ in range(200)]
    texts += [letters * times for letters in (" ", "a", "ab", "漢字", "thein") for times in (1, 15, 16, 17, 31, 40, 20_000)]
    for text, ids in zip(texts, tokenizer.encode(texts)):
        assert unpacked(ids) == plain.encode(text, add_eos=True)
        assert tokenizer.decode(unpacked(ids)) == plain.decode(unpacked(ids)) == text.replace("▁", " ")
    for _ in range(2000):  # ids in no sensible order, many of single bytes
        ids = [pick.choice([pick.randrange(32_000), pick.randrange(270)]) for _ in range(pick.randrange(8))]
        assert tokenizer.decode(ids) == plain.decode(ids)


def test_table(spark, path, plain):
    pieces = SentencePieces(spark, path)
    texts = [*ODD, *[(n, prose(n, 300)) for n in range(10, 20)]]
    ids = documents(spark, texts, ids="x").select("text", pieces.encode("text").alias("found"))
    for row in ids.select("text", "found", pieces.decode("found").alias("back")).collect():
        assert unpacked(row["found"]) == plain.encode(row["text"] or "", add_eos=True)
        assert row["back"] == (row["text"] or "")
    assert documents(spark, texts).limit(0).select(pieces.encode("text")).count() == 0


def test_each_text_is_encoded_once(spark, tmp_path):
    documents(spark, ODD[:2]).write.parquet(f"{tmp_path}/documents.parquet")
    assert times_encoded(jobs.piece_tokens(spark, str(tmp_path))) == 1


def test_digests_of_a_folder(spark, plain, tmp_path):
    documents(spark, texts := [*ODD[:4], *ODD[6:]], source="x").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in jobs.piece_tokens(spark, str(tmp_path)).collect()}
    for doc, text in texts:
        ids = plain.encode(text or "", add_eos=True)
        assert found[doc]["n_tokens"] == len(ids)
        assert found[doc]["ids_sha256"] == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[doc]["decoded_sha256"] == sha256(plain.decode(ids).encode()).hexdigest()
