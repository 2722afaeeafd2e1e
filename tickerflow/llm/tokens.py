"""Token ids of whole documents by a tokenizer file that drops white space.

The file's merges are restated as ranks of byte strings, with a space as the mark that ends
each word: no word holds one. Arrow kernels number the distinct words of many texts, and a
library for ranked bytes encodes those in one call.
"""

from __future__ import annotations

import gc
import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer

from tickerflow.llm.byte_bpe import in_groups

#: Characters of text that are encoded at a time.
GROUP_CHARS = 2_000_000
#: White space other than the plain space.
_BLANK = re.compile("[\t-\r\x85\xa0  -     　]")
#: Scripts whose letters depend on the version of Unicode.
_RECENT = re.compile("[ᲀ-᲏Ꟁ-ꟿ\U00010400-\U0001efff\U0001fb00-\U0010ffff]").search


def byte_characters() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary: visible Latin-1
    characters stand for themselves, the other bytes follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(others)}


class WordTokens:
    """Encodes texts by a definition of lower-case, byte-level words with an end mark."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        mark, vocabulary = parts["model"]["end_of_word_suffix"], parts["model"]["vocab"]
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        characters = byte_characters()
        # A word's last byte takes up its mark before anything merges.
        order = [*characters, *(character + mark for character in characters), *("".join(pair) for pair in parts["model"]["merges"])]
        spelled = {token: bytes(characters[character] for character in token.removesuffix(mark)) + b" " * token.endswith(mark) for token in order}
        ranks = {spelled[token]: rank for rank, token in enumerate(order)}
        self.ids, self.line_end = np.array([vocabulary[token] for token in order], "<u4"), ranks[b"\n "]
        self.ranks = Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def _plain(self, text: str) -> str:
        """The text in composed form and lower case, also a sigma that ends a word, with
        spaces as its only white space."""
        if not text.isascii():
            text = normalize("NFC", text).replace("Σ", "σ")
        return _BLANK.sub(" ", text.lower())

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Each text's ids, without special tokens."""
        for group in in_groups(texts, GROUP_CHARS):
            parts = pc.split_pattern(pa.array(map(self._plain, group), pa.string()), " ")
            words = pc.list_flatten(parts).dictionary_encode()
            # Each distinct word on its own line, a space behind each piece that is encoded alone.
            lines = pc.replace_substring_regex(words.dictionary, pattern=self.pattern, replacement=r"\0 ")
            lines = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n ")[0].as_py()
            ranks = self.ranks.encode_to_numpy(lines + "\n ", allowed_special=set(), disallowed_special=())
            stops = np.flatnonzero(ranks == self.line_end)
            word = words.indices.to_numpy()
            sizes = np.diff(stops, prepend=-1)[word] - 1
            ends = np.cumsum(sizes)
            ids = self.ids[ranks][np.arange(sizes.sum()) + np.repeat(stops[word] - ends, sizes)]
            for text, own in zip(group, np.split(ids, np.append(0, ends)[np.cumsum(parts.value_lengths())[:-1]])):
                recent = not text.isascii() and _RECENT(text)
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4") if recent else own


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's content (a few MB), read on the driver only."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@contextmanager
def word_tokens(definition: str) -> Iterator[WordTokens]:
    """An encoder for one task. Its memory is given back at the end, as the worker process
    goes on to other tasks."""
    yield WordTokens(definition)
    gc.collect()
    pa.default_memory_pool().release_unused()
