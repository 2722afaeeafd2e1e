"""Personal data in texts: exact rules for four kinds, and a conditional random field that
adds what the rules miss.

The field is a linear chain over the words that hold a digit or an @; other words never
belong to a span, so they cut the text into short chains that decode independently, and
exactly. Its features are word shapes. It is trained on a small table of labelled lines
and decoded by Viterbi, many chains at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

#: Labelled lines, all made up: [kind: text] marks a span. They hold forms that the rules
#: accept, forms that only the field can find, and numbers that are no personal data.
LABELLED_LINES = (
    "write to [email: ann.lee@mail.example.com] today",
    "contact [email: bob77@example.org], please",
    "from [email: josé.díaz@example.com] to all",
    "reach me at [email: kim_4@localhost] now",
    "mail [email: müller@example.de]. thanks",
    "host [ip: 10.20.30.40] is down",
    "login from [ip: 192.168.100.7]. then",
    "seen at [ip: 203.0.113.9], twice",
    "card [card: 4111 1111 1111 1111] was used",
    "paid with [card: 5500-0000-0000-0004] and left",
    "number [card: 340000000000009] expired",
    "card [card: 4111.1111.1111.1111] was used",
    "use [card: 6011.0000.0000.0004] for it",
    "call [phone: +1 (212) 555-0147] now",
    "ring [phone: +44 20 7946 0018] later",
    "phone [phone: +49 30 90182 0155] or write",
    "call [phone: (415) 555-0132] now",
    "his number is [phone: (646) 555-0178], she said",
    "ring [phone: (303) 555-0111] or [phone: (303) 555-0112]",
    "call [phone: 212-555-0199] today",
    "the office, [phone: 617-555-0143], is closed",
    "version 3.0 of the license",
    "released under CC BY 4.0. and later",
    "section 4.2.1 says so",
    "in 2019 and 2020 it grew",
    "pages 120-145 of volume 12",
    "score 3-2 after 90 minutes",
    "about 1,250,000 people in 14 towns",
    "at 10:45 on 2021-03-04 it began",
    "token 9f86d081884c7d659a2feaa0c55ad015 is set",
    "room 14b on floor 3",
    "order 12345678 has 3 items",
    "id 9007199254740993 was assigned",
    "grew by 12.5% to $400",
    "follow @someone for news",
    "meet @ noon (2) or 3-4 days later",
    "(12) see note 7",
    "from 1998-2004 in 3 parts",
    "isbn 978-0-000000-00-2 in print",
)

_RUN = re.compile(r"[0-9][0-9.]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outwards from each @, so long runs of letters cost no more than one look."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        else:
            end = max(end, at + 1)
        at = text.find("@", end)


def luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (sum(values[::2]) + sum(value * 2 - 9 * (value > 4) for value in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(char for char in text if char in "0123456789")


def rule_spans(text: str) -> list[Span]:
    """Spans by rule, by kind and start: leftmost matches that pass their kind's check."""
    spans = [("email", start, end) for start, end in _emails(text)]
    for run in _RUN.finditer(text):
        if run[0].count(".") >= 3:
            for found in _IP.finditer(text, run.start(), run.end()):
                if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found[0].split(".")):
                    spans.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 13 and 13 <= len(digits := _digits(found[0])) <= 19 and luhn(digits):
            spans.append(("card", *found.span()))
    for found in _PHONE.finditer(text):
        if 9 <= len(_digits(found[0])) <= 15:
            spans.append(("phone", *found.span()))
    return spans


_ACTIVE = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")
_EDGES = re.compile(r"[^\w+(]*(.*?)[^\w)]*\Z", re.S)
#: Longer words count as ordinary text.
LONGEST_WORD = 80


def chains(text: str) -> list[list[tuple[int, int]]]:
    """Neighbouring words with a digit or an @, as runs of (start, end)."""
    found, end = [], 0
    match = _ACTIVE.search(text)
    while match:
        start = match.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        space = _SPACE.search(text, match.end())
        stop = space.start() if space else len(text)
        if stop - start <= LONGEST_WORD:
            if found and found[-1][-1][1] == end and start and text[end:start].isspace():
                found[-1].append((start, stop))
            else:
                found.append([(start, stop)])
        end = stop
        match = _ACTIVE.search(text, stop)
    return found


def shape(word: str) -> list[str]:
    """Features of a word: its shape, with and without the lengths of its digit runs."""
    core = _EDGES.match(word)[1]
    coarse = re.sub(r"[^\W\d_]+", "a", core)
    runs = re.sub(r"[0-9]+", lambda run: str(min(len(run[0]), 9)), coarse)
    plain = re.sub(r"[0-9]+", "9", coarse)
    ended = "ended" if word[-1:] in ",.;" else "open"
    return [f"runs {runs}", f"shape {plain}", ended, f"digits {min(len(_digits(core)), 12)}", f"at {'@' in core}"]


LABELS = ("other", *(f"{part} {kind}" for kind in KINDS for part in ("first", "next")))


class ChainField:
    """A linear-chain conditional random field: weights of features and of label pairs."""

    def __init__(self, names: Iterable[str]):
        self.index = {name: number for number, name in enumerate(names)}
        self.weights = np.zeros((len(self.index) + 1, len(LABELS)))
        self.moves = np.zeros((len(LABELS), len(LABELS)))
        self.allowed = np.array([[not b.startswith("next") or a[5:].strip() == b[5:].strip() and a != "other" for b in LABELS] for a in LABELS])
        self.first = np.array([label.startswith("next") for label in LABELS]) * -1e9

    def scores(self, features: list[list[str]]) -> np.ndarray:
        """Label scores per word; unknown features share the last, unweighted, row."""
        none = len(self.index)
        return np.stack([self.weights[[self.index.get(name, none) for name in word]].sum(0) for word in features])

    def fit(self, lines: list[tuple[list[list[str]], list[int]]], steps: int = 300, rate: float = 0.5, ridge: float = 0.02) -> ChainField:
        """Maximises the likelihood of the labelled chains by gradient steps."""
        squares = [np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)]
        for _ in range(steps):
            slopes = [-ridge * self.weights, -ridge * self.moves]
            for features, labels in lines:
                self._add_slopes(features, labels, *slopes)
            for value, slope, square in zip((self.weights, self.moves), slopes, squares):
                square += slope**2
                value += rate * slope / np.sqrt(square)
        self.weights[-1] = 0
        return self

    def _add_slopes(self, features: list[list[str]], labels: list[int], weights: np.ndarray, moves: np.ndarray) -> None:
        """Adds what the labels show less what the field expects."""
        scores, steps = self.scores(features), np.where(self.allowed, self.moves, -1e9)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0] + self.first
        for t in range(1, len(scores)):
            ahead[t] = scores[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + steps, axis=0)
        for t in range(len(scores) - 2, -1, -1):
            behind[t] = np.logaddexp.reduce(steps + scores[t + 1] + behind[t + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        for t, word in enumerate(features):
            gap = -np.exp(ahead[t] + behind[t] - total)
            gap[labels[t]] += 1
            np.add.at(weights, [self.index.get(name, len(self.index)) for name in word], gap)
            if t:
                moves -= np.exp(ahead[t - 1][:, None] + steps + scores[t] + behind[t] - total)
                moves[labels[t - 1], labels[t]] += 1

    def decode(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest labels of each chain, by Viterbi over all chains of a length."""
        out: list[np.ndarray] = [np.empty(0, int)] * len(scores)
        steps = np.where(self.allowed, self.moves, -1e9)
        order = sorted(range(len(scores)), key=lambda n: len(scores[n]))
        for length, same in groupby(order, key=lambda n: len(scores[n])):
            same = list(same)
            each = np.stack([scores[n] for n in same])
            best, back = each[:, 0] + self.first, []
            for t in range(1, length):
                paths = best[:, :, None] + steps
                back.append(paths.argmax(1))
                best = paths.max(1) + each[:, t]
            labels = [best.argmax(1)]
            for came in reversed(back):
                labels.append(came[np.arange(len(same)), labels[-1]])
            for n, found in zip(same, np.stack(labels[::-1], axis=1)):
                out[n] = found
        return out


def parse_labelled(line: str) -> tuple[str, list[Span]]:
    """A labelled line's text and spans."""
    text, spans, end = "", [], 0
    for mark in re.finditer(r"\[(\w+): ([^\]]*)\]", line):
        text += line[end : mark.start()]
        spans.append((mark[1], len(text), len(text) + len(mark[2])))
        text, end = text + mark[2], mark.end()
    return text + line[end:], spans


def labelled_lines(spark: SparkSession) -> DataFrame:
    """The built-in training table: one labelled `line` per row."""
    return spark.createDataFrame([(line,) for line in LABELLED_LINES], "line string")


def train(labelled: DataFrame) -> ChainField:
    """Fits a field to a small table of labelled lines (thousands at most)."""
    lines = []
    for (line,) in labelled.select("line").filter("line is not null").orderBy("line").toLocalIterator():
        text, spans = parse_labelled(line)
        for chain in chains(text):
            labels, before = [], None
            for start, end in chain:
                inside = next((span for span in spans if span[1] < end and start < span[2]), None)
                labels.append(0 if inside is None else LABELS.index(f"{'next' if inside == before else 'first'} {inside[0]}"))
                before = inside
            lines.append(([shape(text[start:end]) for start, end in chain], labels))
    names = sorted({name for features, _ in lines for word in features for name in word})
    return ChainField(names).fit(lines)


def field_spans(field: ChainField, texts: list[str]) -> list[list[Span]]:
    """Each text's spans by the field alone, without the punctuation around them."""
    found: list[list[Span]] = [[] for _ in texts]
    every = [(n, chain) for n, text in enumerate(texts) for chain in chains(text)]
    scores = [field.scores([shape(texts[n][start:end]) for start, end in chain]) for n, chain in every]
    for (n, chain), labels in zip(every, field.decode(scores)):
        spans: list[list] = []
        for (start, end), label in zip(chain, labels.tolist()):
            part, _, kind = LABELS[label].partition(" ")
            if part == "first":
                spans.append([kind, start, end])
            elif part == "next":
                spans[-1][2] = end
        for kind, start, end in spans:
            core = _EDGES.match(texts[n][start:end])
            if core.end(1) > core.start(1):
                found[n].append((kind, start + core.start(1), start + core.end(1)))
    return found


def all_spans(field: ChainField, texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
    """Per text: the rules' spans, and those with what the field adds: spans clear of them,
    and longer ones of the same kind round them."""
    for text, more in zip(texts, field_spans(field, texts)):
        base = rule_spans(text)
        clear = lambda span, known: span[2] <= known[1] or known[2] <= span[1]
        wider = lambda span, known: span != known and span[0] == known[0] and span[1] <= known[1] and known[2] <= span[2]
        added = [span for span in more if all(clear(span, known) or wider(span, known) for known in base)]
        yield base, sorted([*base, *added], key=lambda span: (KINDS.index(span[0]), span[1]))


SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_private_data(text: Column, field: ChainField) -> Column:
    """A struct of two arrays of (kind, start, end): `base` by rule, `spans` with all.

    Positions are code points, ends exclusive. Null and empty texts have none.
    """

    @F.pandas_udf(f"base {SPANS}, spans {SPANS}")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = all_spans(field, texts.tolist())
        return pd.DataFrame([[[dict(zip(("kind", "start", "end"), span)) for span in spans] for spans in both] for both in rows], columns=["base", "spans"])

    return find(F.coalesce(text, F.lit("")))


def mask_private_data(text: Column, field: ChainField) -> Column:
    """The text with every span replaced by its kind in brackets. Null stays null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        masked = []
        for text, (_, spans) in zip(texts, all_spans(field, [text or "" for text in texts])):
            parts, end = [], 0
            for kind, start, stop in sorted(spans, key=lambda span: span[1]):
                if start >= end:
                    parts += [text[end:start], f"[{kind}]"]
                end = max(end, stop)
            masked.append(text if text is None else "".join([*parts, text[end:]]))
        return pd.Series(masked, dtype=object)

    return mask(text)
