"""Byte-level BPE encoding and decoding by a lazily built finite-state transducer.

Rank-ordered merging is local: a token sequence is the encoding of its bytes exactly when
every neighbouring pair of tokens is stable, that is, no merge across their border would
have come before the merges that built them. So one left-to-right pass can keep, for each
border where a longer token may still begin, the token before it and the trie node of the
bytes since. These open paths are the transducer's state. Of the tokens that end at a byte,
just one fits, which makes the transducer deterministic; whether a pair of tokens fits is
worked out when a text first needs it. A token is certain after at most one longest token
of lookahead. Many words take each step together.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the rank files' tokenizers cut a text into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded words that are kept; a full table is emptied and fills again.
MEMO_ENTRIES = 500_000

NEVER = 1 << 60


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank per line."""
    pairs = (line.split() for line in data.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class PairTable:
    """Numbers by key, looked up for many keys together. Keys are not negative."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = (4 * len(keys)).bit_length()
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, -1, "i8"), np.full(1 << bits, -1, "i4")
        slot = slots(keys, self.shift)
        while len(keys):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys  # of several keys with one slot, the last stays
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & self.mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 where there is none."""
        slot = slots(keys, self.shift)
        held = self.keys[slot]
        found = np.where(held == keys, self.values[slot], -1)
        at = np.flatnonzero((held != keys) & (held >= 0))
        slot = slot[at]
        while len(at):
            slot = (slot + 1) & self.mask
            held = self.keys[slot]
            same = held == keys[at]
            found[at[same]] = self.values[slot[same]]
            on = ~same & (held >= 0)
            at, slot = at[on], slot[on]
        return found


def slots(keys: np.ndarray, shift: np.uint64) -> np.ndarray:
    return (keys.view("u8") * np.uint64(0x9E3779B97F4A7C15) >> shift).view("i8")


class MergeTransducer:
    """Encodes pieces of bytes into token ids, one byte of every piece at a time."""

    def __init__(self, ranks: dict[bytes, int], memo_bits: int = 20):
        self.ranks = ranks
        trie, ends = {}, [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = trie.setdefault(node << 8 | byte, len(ends))
                if node == len(ends):
                    ends.append(-1)
            ends[node] = rank
        self.ends, self.inner = np.array(ends), np.zeros(len(ends), bool)
        arcs = np.fromiter(trie, "i8", len(trie))
        self.arcs = PairTable(arcs, np.fromiter(trie.values(), "i8", len(trie)))
        self.inner[arcs >> 8] = True
        self._take_apart()
        # Verdicts on pairs of tokens, each in the one slot that its pair may take.
        self.memo_shift = np.uint64(64 - memo_bits)
        self.pairs, self.verdicts = np.full(1 << memo_bits, -1, "i8"), np.zeros(1 << memo_bits, bool)

    def _take_apart(self) -> None:
        """The two tokens whose merge makes each token, and every pair that merges."""
        count = max(self.ranks.values(), default=0) + 1
        self.sizes, self.reached = np.zeros(count, "i8"), np.zeros(count, bool)
        self.made = np.full(count, -1, "i8")  # the rank of the merge; -1 for single bytes
        self.first, self.second = np.zeros(count, "i8"), np.zeros(count, "i8")
        pairs, merged = [], []
        for token, rank in sorted(self.ranks.items(), key=lambda item: item[1]):
            self.sizes[rank] = len(token)
            if len(token) == 1:
                self.reached[rank] = True
                continue
            cuts = [(self.ranks.get(token[:at]), self.ranks.get(token[at:])) for at in range(1, len(token))]
            cuts = [cut for cut in cuts if None not in cut]
            pairs += [a << 32 | b for a, b in cuts]
            merged += [rank] * len(cuts)
            halves = cuts[0] if len(token) == 2 else self._halves(token, rank)
            if halves and self.reached[list(halves)].all():
                self.reached[rank], self.made[rank] = True, rank
                self.first[rank], self.second[rank] = halves
        self.merges = PairTable(np.array(pairs, "i8"), np.array(merged, "i8"))

    def _halves(self, token: bytes, made: int) -> tuple[int, int] | None:
        """The last two parts of a token that is merged from its bytes; None if merging never
        reaches it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        ranks = [self.ranks.get(token[i : i + 2], NEVER) for i in range(len(token) - 1)]
        while len(parts) > 2:
            rank = min(ranks)
            if rank >= made:
                return None
            at = ranks.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            for i in range(max(at - 1, 0), min(at + 1, len(ranks))):
                ranks[i] = self.ranks.get(parts[i] + parts[i + 1], NEVER)
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _stable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether no merge joins each two tokens, of which the left may be the start (-1).

        Merges are undone from the last one back; before each, the two tokens that then met
        must not have had an earlier merge of their own. Equal ranks merge from the left.
        """
        stable = self.reached[right]
        at = np.flatnonzero(stable & (left >= 0))
        left, right, until = left[at], right[at], np.full(len(at), NEVER)
        while len(at):
            rank = self.merges.find(left << 32 | right)
            joined = (rank >= 0) & (2 * rank.astype("i8") < until)
            stable[at[joined]] = False
            made_left, made_right = self.made[left], self.made[right]
            on = ~joined & ((made_left >= 0) | (made_right >= 0))
            at, left, right, made_left, made_right = at[on], left[on], right[on], made_left[on], made_right[on]
            later = made_right >= made_left
            until = 2 * np.maximum(made_left, made_right) + later
            left, right = np.where(later, left, self.second[left]), np.where(later, self.first[right], right)
        return stable

    def _fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair is stable. New pairs take the place of older ones."""
        pairs = (left + 1) << 32 | right
        slot = slots(pairs, self.memo_shift)
        fits = self.verdicts[slot]
        new = np.flatnonzero(self.pairs[slot] != pairs)
        if len(new):
            fits[new] = self._stable(left[new], right[new])
            order = np.unique(slot[new], return_index=True)[1]  # one pair a slot
            self.pairs[slot[new[order]]], self.verdicts[slot[new[order]]] = pairs[new[order]], fits[new[order]]
        return fits

    def _last_tokens(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each piece (a column, longest first) the last token of every prefix."""
        last = np.full((len(data) + 1, len(lengths)), -1, "i8")
        row = left = node = np.empty(0, "i8")
        for step, bytes_ in enumerate(data):
            count = np.searchsorted(-lengths, -step)
            on = row < count
            row, left = np.append(row[on], np.arange(count)), np.append(left[on], last[step, :count])
            arc = np.append(node[on], np.zeros(count, "i8")) << 8 | bytes_[row]
            node = self.arcs.find(arc)
            on = node >= 0
            row, left, node = row[on], left[on], node[on].astype("i8")
            ended = np.flatnonzero(self.ends[node] >= 0)
            token = self.ends[node[ended]]
            fits = self._fits(left[ended], token)
            last[step + 1, row[ended[fits]]] = token[fits]
            on = self.inner[node]
            row, left, node = row[on], left[on], node[on]
        return last

    def encode(self, pieces: list[bytes], cells: int = 1 << 20) -> dict[bytes, bytes]:
        """Each piece's ids as packed 32-bit numbers."""
        ids = {piece: self.ranks[piece].to_bytes(4, "little") for piece in pieces if piece in self.ranks}
        rest = sorted((piece for piece in pieces if piece not in ids), key=len, reverse=True)
        while rest:
            part = rest[: max(1, cells // len(rest[0]))]
            del rest[: len(part)]
            lengths = np.array([len(piece) for piece in part])
            data = np.frombuffer(b"".join(piece.ljust(lengths[0], b"\0") for piece in part), "u1").reshape(len(part), -1)
            last = self._last_tokens(data.T, lengths)
            row, at, found = np.arange(len(part)), lengths, []
            while len(row):  # back from each end, token by token
                token = last[at, row]
                found.append((row, at, token))
                at = at - self.sizes[token]
                row, at = row[at > 0], at[at > 0]
            row, at, token = np.concatenate(found, axis=1)
            packed = token[np.lexsort((at, row))].astype("<u4").tobytes()
            stops = (4 * np.cumsum(np.bincount(row))).tolist()
            ids.update(zip(part, (packed[a:b] for a, b in zip([0, *stops], stops))))
        return ids


class TextEncoder:
    """Encodes whole texts. Recurring words are looked up instead of encoded again."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer = MergeTransducer(ranks)
        self.pieces = regex.compile(pattern).findall
        self.inner_space = regex.compile(r"\s ").search
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The text cut at each space that follows a visible character; the space is left
        out, and a first empty word stands for the start of the text.

        A piece may begin with a space but never runs on into one, so no piece is cut.
        """
        words = text.split(" ")
        if self.inner_space(text):
            joined = words[:1]
            for word in words[1:]:
                if joined[-1][-1:].isspace() or not joined[-1] and len(joined) > 1:
                    joined[-1] += " " + word
                else:
                    joined.append(word)
            words = joined
        return words

    def learn(self, words: set[str]) -> None:
        """Encodes new words, each after a space."""
        whole, cut = {}, {}
        for word in words:
            parts = self.pieces(" " + word)
            if len(parts) == 1:
                whole[word] = parts[0].encode()
            else:
                cut[word] = [part.encode() for part in parts]
        ids = self.transducer.encode(list(set(whole.values()).union(*cut.values())))
        self.known.update(zip(whole, map(ids.__getitem__, whole.values())))
        self.known.update((word, b"".join([ids[part] for part in parts])) for word, parts in cut.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as packed 32-bit numbers."""
        if len(self.known) > MEMO_ENTRIES:
            self.known.clear()
        words = [self.words(text) for text in texts]
        self.learn(set().union(*words).difference(self.known))
        # A text's first word has no space before it.
        first = [[piece.encode() for piece in self.pieces(part[0])] for part in words]
        ids = self.transducer.encode(list(set().union(*first)))
        return [b"".join([*map(ids.__getitem__, start), *map(self.known.__getitem__, part[1:])]) for start, part in zip(first, words)]


def in_groups(texts: list[str], chars: int = 4_000_000) -> Iterator[list[str]]:
    """Consecutive texts of about so many characters together; a longer text stays whole."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= chars:
            yield group
            group, size = [], 0
    yield group


def decode_stream(ids: Iterable[int], tokens: list[bytes], chunk: int = 4096) -> Iterator[str]:
    """Text of a stream of ids, piece by piece.

    A character whose bytes are spread over several tokens is held back until it is
    complete; bytes that are no UTF-8 become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for some in batched(ids, chunk):
        yield machine.decode(b"".join([tokens[i] for i in some]))
    yield machine.decode(b"", True)


@lru_cache(2)
def _encoder(data: bytes) -> TextEncoder:
    return TextEncoder(parse_ranks(data))


@lru_cache(2)
def _token_list(data: bytes) -> list[bytes]:
    ranks = parse_ranks(data)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


class ByteBpe:
    """Columns that encode and decode with one rank file, which only the driver reads."""

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as file:
            self.data = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Binary: the ids of the whole text, 4 little-endian bytes each. Null text: empty."""
        data = self.data

        @F.pandas_udf("binary")
        def encode(texts: pd.Series) -> pd.Series:
            return pd.Series(_encode(data.value, texts), dtype=object)

        return encode(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """String: the text of packed ids. Null: null."""
        data = self.data

        @F.pandas_udf("string")
        def decode(packed: pd.Series) -> pd.Series:
            tokens = _token_list(data.value)
            return pd.Series([None if ids is None else _decode(ids, tokens) for ids in packed], dtype=object)

        return decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Struct: `ids` as `encode` gives them, `listed` as decimal numbers joined by commas,
        and the text `decoded` from them. Each text is encoded once, which a query that
        decodes the column of `encode` and also uses it otherwise does not ensure."""
        data = self.data

        @F.pandas_udf("ids binary, listed string, decoded string")
        def round_trip(texts: pd.Series) -> pd.DataFrame:
            packed, tokens = _encode(data.value, texts), _token_list(data.value)
            return pd.DataFrame({"ids": packed, "listed": [decimal_ids(ids) for ids in packed],
                                 "decoded": [_decode(ids, tokens) for ids in packed]}, dtype=object)

        return round_trip(F.coalesce(text, F.lit("")))


def _encode(data: bytes, texts: pd.Series) -> list[bytes]:
    encoder = _encoder(data)
    return [ids for group in in_groups(texts) for ids in encoder.encode(group)]


def _decode(ids: bytes, tokens: list[bytes]) -> str:
    return "".join(decode_stream(np.frombuffer(ids, "<u4").tolist(), tokens))


def decimal_ids(packed: bytes, separator: str = ",") -> str:
    """Packed ids as decimal numbers."""
    return separator.join(map(str, np.frombuffer(packed, "<u4").tolist()))
