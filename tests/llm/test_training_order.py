"""Training order: the permutation, the shards, and reading on from any slot."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pytest
from rows import ODD, documents, prose
from tokenizers import Tokenizer

from tickerflow.llm.training_order import permute, read_slots, token_sequences, write_training_order


@pytest.mark.parametrize("size", [1, 2, 3, 5, 17, 1000, 4097])
def test_permutation(size):
    slots = permute(np.arange(size), size, 99)
    assert sorted(slots.tolist()) == list(range(size))
    if size > 100:
        assert (slots != permute(np.arange(size), size, 98)).mean() > 0.9
        assert abs(np.corrcoef(np.arange(size), slots)[0, 1]) < 0.15


def test_every_token_is_written_once(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, *[(n, prose(n, 500)) for n in range(10, 40)]]
    sequences = token_sequences(documents(spark, texts, size="x"), path, 128).checkpoint()
    index = write_training_order(sequences, str(tmp_path / "shards"), 128, key=7, shard_slots=16).orderBy("slot").collect()
    assert [row["slot"] for row in index] == list(range(len(index)))
    read = list(read_slots(str(tmp_path / "shards"), 0, len(index) + 5, 128, 16))
    assert [crc32(ids[: row["size"]].tobytes()) for ids, row in zip(read, index, strict=True)] == [row["crc32"] for row in index]
    plain = Tokenizer.from_file(path)
    expected = np.bincount(np.concatenate([[*plain.encode(text or "", add_special_tokens=False).ids, 0] for _, text in texts]))
    written = np.concatenate([ids[: row["size"]] for ids, row in zip(read, index)])
    assert np.bincount(written, minlength=len(expected)).tolist() == expected.tolist()
    later = list(read_slots(str(tmp_path / "shards"), 21, 9, 128, 16))
    assert [ids.tolist() for ids in later] == [ids.tolist() for ids in read[21:30]]


def test_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sequences = token_sequences(documents(spark, [(1, "x")]).limit(0), path, 128).checkpoint()
    assert write_training_order(sequences, str(tmp_path / "none"), 128, key=7).count() == 0
