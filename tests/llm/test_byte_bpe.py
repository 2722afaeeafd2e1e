"""Byte-level tokens against the tiktoken library, and the way back to the text."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from rows import ODD, documents, prose, times_encoded

from tickerflow.llm import documents as jobs
from tickerflow.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, MergeTransducer, TextEncoder, decode_stream, parse_ranks

ALPHABETS = ("ab ", "aeiou th\n", "0123 9.\t'sll", "éüñ漢字　  \n", "abcdefghijklmnopqrstuvwxyz", "\n \t\r\x1c\x85", " 😀 á")


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return parse_ranks(file.read())


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("memo_bits", [4, 20])
def test_random_texts(ranks, plain, memo_bits):
    pick, encoder = random.Random(3), TextEncoder(ranks)
    encoder.transducer = MergeTransducer(ranks, memo_bits)
    texts = ["".join(pick.choices(letters, k=pick.randrange(200))) for letters in ALPHABETS for _ in range(60)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)


def test_table_round_trip(spark, plain):
    bpe = ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = [*ODD, *[(n, prose(n, 300)) for n in range(10, 20)]]
    ids = documents(spark, texts).select("text", bpe.encode("text").alias("ids"))
    for row in ids.select("text", "ids", bpe.decode("ids").alias("back")).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode_ordinary(row["text"] or "")
        assert row["back"] == (row["text"] or "")


def test_digests_of_a_folder(spark, plain, tmp_path):
    documents(spark, texts := [*ODD[:4], *ODD[6:]]).write.parquet(f"{tmp_path}/documents.parquet")
    digests = jobs.byte_tokens(spark, str(tmp_path))
    found = {row["doc_id"]: row for row in digests.collect()}
    for doc, text in texts:
        ids = plain.encode_ordinary(text or "")
        assert found[doc]["n_tokens"] == len(ids)
        assert found[doc]["ids_sha256"] == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[doc]["decoded_sha256"] == sha256((text or "").encode()).hexdigest()
    assert times_encoded(digests) == 1
    assert digests.limit(0).count() == 0


def test_stream_holds_back_split_characters():
    tokens = [bytes([n]) for n in range(256)]
    parts = list(decode_stream(iter("é漢😀".encode()), tokens, chunk=1))
    assert "".join(parts) == "é漢😀"
    assert set(parts) == {"", "é", "漢", "😀"}
    assert "".join(decode_stream([0xE6, 0xBC], tokens)) == "�"
