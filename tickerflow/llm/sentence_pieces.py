"""SentencePiece encoding and decoding by vectorised merge rounds.

The distinct words of many texts lie in one flat array of symbols. It is cut wherever two
neighbouring characters stand side by side in no piece of the vocabulary, as no merge
crosses such a place. In each round every word merges its best pair, from the left, at all
its places at once; then the array is compacted and only the new symbols' pairs are ranked
again. Words without a pair leave the array. Characters that are no piece become their
UTF-8 bytes.
"""

from __future__ import annotations

import codecs
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickerflow.llm.byte_bpe import decimal_ids, in_groups

SPACE = "▁"
NEVER = np.iinfo("i4").max
#: Characters that are encoded together.
GROUP_CHARS = 1 << 20


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    """One U+FFFD for each byte that belongs to no character."""
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _each_byte)


class PieceTokenizer:
    """Encodes and decodes with a BPE model file that has byte pieces."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.byte_ids = np.array([n for n in ids if self.model.is_byte(n)], "i4")
        if len(self.byte_ids) != 256 or not self.model.normalize("a").startswith(SPACE):
            raise ValueError("the model needs a piece for every byte, and a space before each text")
        special = {*self.byte_ids.tolist(), *(n for n in ids if self.model.is_control(n) or self.model.is_unknown(n))}
        pieces = {self.model.id_to_piece(n): n for n in ids if n not in special}
        self._rank_pairs(pieces)
        self._list_characters(pieces)
        texts = {n: piece.replace(SPACE, " ").encode() for piece, n in pieces.items()} | {n: bytes([byte]) for byte, n in enumerate(self.byte_ids.tolist())}
        texts[self.model.unk_id()] = " ⁇ ".encode()
        self.texts = [texts.get(n, b"") for n in ids]

    def _rank_pairs(self, pieces: dict[str, int]) -> None:
        """The pairs of symbols that merge, with the place of the merge in the order of scores."""
        scores = {piece: self.model.get_score(n) for piece, n in pieces.items() if len(piece) > 1}
        # Runs of spaces that share the lowest score merge last, from the left: longest piece first.
        lowest = min(scores.values(), default=0)
        tied = {piece for piece, score in scores.items() if score == lowest}
        runs = tied if len(tied) > 1 else set()
        order = sorted(scores.keys() - runs, key=lambda piece: -scores[piece])
        if SPACE not in pieces or len({scores[piece] for piece in order}) < len(order) or any(run.strip(SPACE) for run in runs) or any(SPACE in piece[1:] for piece in order):
            raise ValueError("a space may only begin a piece, and only runs of spaces may share a score")
        self._cut_spaces({1: pieces[SPACE], **{len(run): pieces[run] for run in runs}})
        self.single = dict(pieces)
        for character in set("".join(order)) - pieces.keys():  # part of pieces, but none itself
            self.single[character] = len(self.single) + self.model.get_piece_size()
        self.base = max(self.single.values()) + 1
        self.merged = np.array([pieces[piece] for piece in order], "i4")
        pairs = {}
        for rank, piece in enumerate(order):
            for cut in range(1, len(piece)):
                left, right = self.single.get(piece[:cut]), self.single.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.base + right] = rank
        self.pairs = np.array([-1, *sorted(pairs)], "i8")
        self.ranks = np.array([NEVER, *(pairs[pair] for pair in self.pairs[1:].tolist())], "i4")

    def _cut_spaces(self, runs: dict[int, int]) -> None:
        """For runs of up to the longest piece's size: the piece that begins at each place, or -1."""
        self.longest = max(runs)
        self.space_cuts = np.full((self.longest + 1, self.longest), -1, "i4")
        for size in range(1, self.longest + 1):
            at = 0
            while at < size:
                step = max(run for run in runs if run <= size - at)
                self.space_cuts[size, at] = runs[step]
                at += step

    def _list_characters(self, pieces: dict[str, int]) -> None:
        """Each character's symbol, and which characters stand side by side in a piece."""
        characters = sorted(name for name in self.single if len(name) == 1)
        points = [ord(character) for character in characters]
        self.symbols, self.kinds = np.full(0x110000, -1, "i4"), np.zeros(0x110000, "i4")
        self.symbols[points] = [self.single[character] for character in characters]
        self.kinds[points] = np.arange(1, len(points) + 1)
        self.beside = np.zeros((len(points) + 1, len(points) + 1), bool)
        for piece in pieces:
            if piece.strip(SPACE):
                kinds = self.kinds[[ord(character) for character in piece]]
                self.beside[kinds[:-1], kinds[1:]] = True

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair's merge in the order of merges; NEVER if it has none."""
        pairs = left.astype("i8") * self.base + right
        at = np.searchsorted(self.pairs, pairs)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == pairs, self.ranks[at], NEVER)

    def _places(self, symbols: np.ndarray, ranks: np.ndarray, starts: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Where each word's best pair merges in this round: at all its places, from the left.

        Merging goes on behind the first place only while it makes no better pair.
        """
        hits = np.flatnonzero(ranks == np.repeat(best, np.diff(starts, append=len(ranks))))
        number = np.arange(len(hits))
        run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, number, 0))
        hits = hits[(number - run) % 2 == 0]  # a symbol merges once
        if len(hits) == np.count_nonzero(best >= 0):
            return hits
        word = np.searchsorted(starts, hits, "right")
        more = np.flatnonzero(word[:-1] == word[1:])  # places that others of their word follow
        at, made = hits[more], self.merged[ranks[hits[more]]]
        left = np.where((more > 0) & (hits[more - 1] == at - 2), made, symbols[at - 1])
        inner = at > starts[word[more] - 1]
        better = np.zeros(len(hits), "i8")
        better[more] = (self._rank(made, symbols[at + 2]) < ranks[at]) | inner & (self._rank(left, made) < ranks[at])
        before = np.cumsum(better) - better
        return hits[before == before[np.searchsorted(word, word)]]

    def _merge(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Merges until no word has a pair left; symbols that went into others become -1.
        `first` marks each word's first symbol."""
        done, at = symbols.copy(), np.arange(len(symbols), dtype="i4")
        ranks = np.full(len(symbols), NEVER, "i4")
        inner = np.flatnonzero(~first[1:])
        ranks[inner] = self._rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(first)
            best = np.minimum.reduceat(ranks, starts)
            best[best == NEVER] = -1
            merge = self._places(symbols, ranks, starts, best)
            done[at[merge]] = symbols[merge] = self.merged[ranks[merge]]
            done[at[merge + 1]] = -1
            stay = np.repeat(best >= 0, np.diff(starts, append=len(first)))
            stay[merge + 1] = False
            merge = (np.cumsum(stay) - 1)[merge]
            stay = np.flatnonzero(stay)
            symbols, at, first, ranks = symbols[stay], at[stay], first[stay], ranks[stay]
            ranks[merge] = NEVER
            changed = np.concatenate([merge, merge[~first[merge]] - 1])
            changed = changed[changed + 1 < len(first)]
            changed = changed[~first[changed + 1]]
            ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
        return done

    def _join_spaces(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Replaces runs of spaces by the longest pieces, from the left; the rest become -1."""
        space = symbols == self.space_cuts[1, 0]
        place = np.flatnonzero(space)
        starts = np.flatnonzero(space & (first | ~np.append(False, space[:-1])))
        run = np.searchsorted(starts, place, "right") - 1
        before = place - starts[run]
        block = before % self.longest
        left = np.bincount(run, minlength=len(starts))[run] - (before - block)
        symbols[place] = self.space_cuts[np.minimum(left, self.longest), block]
        return symbols

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each after a space, in one array, and each word's end in it."""
        points = np.frombuffer("".join(SPACE + word for word in words).encode("utf-32-le"), "u4")
        symbols, kinds = self.symbols[points], self.kinds[points]
        symbols = self._merge(symbols, np.append(True, ~self.beside[kinds[:-1], kinds[1:]]))
        sizes = (symbols >= 0).astype("i8")
        # Characters without a piece: they had no symbol from the start, or one that is no piece's id.
        alone = np.flatnonzero((self.symbols[points] < 0) | (symbols >= len(self.texts)))
        spelled = [chr(point).encode() for point in points[alone].tolist()]
        sizes[alone] = [len(data) for data in spelled]
        ends, ids = np.cumsum(sizes), np.repeat(symbols, sizes)
        if len(alone):
            data = np.frombuffer(b"".join(spelled), "u1")
            into = np.repeat(ends[alone] - np.cumsum(sizes[alone]), sizes[alone]) + np.arange(len(data))
            ids[into] = self.byte_ids[data]
        return ids, ends[np.append(np.flatnonzero(points == ord(SPACE))[1:], len(points)) - 1]

    def encode(self, texts: list[str], end: bool = True) -> list[bytes]:
        """Each text's ids as packed 32-bit numbers, with the end id if `end`.

        A text is cut before each space, and each distinct word is encoded once.
        """
        parts = pc.split_pattern(pa.array([self.model.normalize(text) for text in texts], pa.string()), SPACE)
        first = np.cumsum([0, *parts.value_lengths().to_pylist()])
        words = pc.list_flatten(parts).dictionary_encode()
        used = np.ones(len(words), bool)
        used[first[:-1]] = False  # nothing stands before the space that begins each text
        ids, ends = self._encode_words(words.dictionary.to_pylist() or [""])
        word = words.indices.to_numpy()
        sizes = np.diff(ends, prepend=0)[word] * used
        stops = np.cumsum(sizes)
        ids = ids[np.arange(sizes.sum()) + np.repeat(ends[word] - stops, sizes)]
        bounds = np.append(0, stops)[first]
        text_start = np.zeros(len(ids) + 1, bool)
        text_start[bounds] = True
        ids = self._join_spaces(ids, text_start[:-1])
        bounds = (4 * np.append(0, np.cumsum(ids >= 0))[bounds]).tolist()
        packed = ids[ids >= 0].astype("<u4").tobytes()
        last = np.uint32(self.model.eos_id()).tobytes() if end else b""
        return [packed[a:b] + last for a, b in zip(bounds, bounds[1:])]

    def decode(self, ids: list[int]) -> str:
        """The text of ids. Bytes that form no character become U+FFFD each."""
        data = b"".join(map(self.texts.__getitem__, ids))
        if data[:1] == b" " and self._starts_with_prefix(ids):
            data = data[1:]
        return data.decode("utf-8", "replace-each-byte")

    def _starts_with_prefix(self, ids: list[int]) -> bool:
        """Whether the first piece that has a text begins with the space that encoding adds."""
        lead = next(n for n in ids if self.texts[n])
        return not self.model.is_byte(lead) and not self.model.is_unknown(lead)


@lru_cache(1)
def _tokenizer(model: bytes) -> PieceTokenizer:
    return PieceTokenizer(model)


class SentencePieces:
    """Columns that encode and decode with one model file, which only the driver reads."""

    def __init__(self, spark: SparkSession, model_file: str):
        with open(model_file, "rb") as file:
            self.model = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Binary: the ids of the whole text and the end id, 4 little-endian bytes each.
        A null or empty text has the end id only."""
        model = self.model

        @F.pandas_udf("binary")
        def encode(texts: pd.Series) -> pd.Series:
            return pd.Series(_encode(_tokenizer(model.value), texts), dtype=object)

        return encode(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """String: the text of packed ids. Null: null."""
        model = self.model

        @F.pandas_udf("string")
        def decode(packed: pd.Series) -> pd.Series:
            tokenizer = _tokenizer(model.value)
            return pd.Series([None if ids is None else _decode(tokenizer, ids) for ids in packed], dtype=object)

        return decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Struct: `ids` as `encode` gives them, `listed` as decimal numbers joined by spaces,
        and the text `decoded` from them. Each text is encoded once, which a query that
        decodes the column of `encode` and also uses it otherwise does not ensure."""
        model = self.model

        @F.pandas_udf("ids binary, listed string, decoded string")
        def round_trip(texts: pd.Series) -> pd.DataFrame:
            tokenizer = _tokenizer(model.value)
            packed = _encode(tokenizer, texts)
            return pd.DataFrame({"ids": packed, "listed": [decimal_ids(ids, " ") for ids in packed],
                                 "decoded": [_decode(tokenizer, ids) for ids in packed]}, dtype=object)

        return round_trip(F.coalesce(text, F.lit("")))


def _encode(tokenizer: PieceTokenizer, texts: pd.Series) -> list[bytes]:
    return [ids for group in in_groups(texts, GROUP_CHARS) for ids in tokenizer.encode(group)]


def _decode(tokenizer: PieceTokenizer, ids: bytes) -> str:
    return tokenizer.decode(np.frombuffer(ids, "<u4").tolist())
