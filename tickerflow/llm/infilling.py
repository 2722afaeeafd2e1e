"""Fill-in-the-middle examples: texts rearranged so that a model learns to fill gaps.

A text is cut at two tokens into prefix, middle and suffix, and the parts change places
behind their marks. All bytes of a batch move at once: every part's displacement is noted
where the part begins, a running sum gives it to each byte, and one scatter writes the
outputs. Marks in an output tell where its parts lie, from which one gather restores the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
FORMS = np.array(["plain", "psm", "spm"])
PLAIN, PSM, SPM = range(3)
#: Of 100 texts, those left plain, and of 100 others, those with the suffix first.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20
#: Bytes of text that are rearranged together.
GROUP_BYTES = 1 << 22


def _groups(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive texts of about `GROUP_BYTES` together: their rows, bytes and bounds."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")
    row = 0
    while row < len(texts):
        until = max(row + 1, int(np.searchsorted(bounds, bounds[row] + GROUP_BYTES, "right")) - 1)
        yield slice(row, until), data[bounds[row] : bounds[until]], bounds[row : until + 1] - bounds[row]
        row = until


def _marks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each mark's place, its text and its letter."""
    at = np.flatnonzero(data == PREFIX[0])
    text = np.searchsorted(bounds, at, "right") - 1
    inside = at + MARK <= bounds[text + 1]
    at, text = at[inside], text[inside]
    letter = data[at + 1]
    marks = (data[at + 2] == PREFIX[2]) & np.isin(letter, [PREFIX[1], SUFFIX[1], MIDDLE[1]])
    return at[marks], text[marks], letter[marks]


def _displaced(size: int, starts: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Each byte's place after its part, given by where it starts, has moved by a shift.

    Parts follow each other; of parts that start together, all but the last are empty.
    """
    steps = np.zeros(size + 1, "i8")
    np.add.at(steps, starts, np.diff(shifts, prepend=0))
    return np.cumsum(steps[:-1]) + np.arange(size)


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype("i8")), pa.py_buffer(data)).cast(pa.string())


def rearrange(data: np.ndarray, bounds: np.ndarray, draws: list[np.ndarray]) -> dict[str, pa.Array]:
    """The examples made of a group of texts, given as bytes and bounds, by four random
    numbers for each: two cuts, whether to leave it plain, which form to take."""
    lead = (data & 0xC0) != 0x80
    letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    goes_on = letter & np.append(False, letter[:-1])[: len(data)]
    goes_on[bounds[:-1][bounds[:-1] < len(data)]] = False
    tokens = np.flatnonzero(lead & ~goes_on)
    before = np.searchsorted(tokens, bounds)
    count = np.diff(before)
    cuts = np.sort([draw % (count + 1) for draw in draws[:2]], axis=0)
    start, end = bounds[:-1], bounds[1:]
    first, second = (np.where(cut < count, np.append(tokens, 0)[before[:-1] + np.minimum(cut, count)], end) for cut in cuts)
    form = np.where(draws[3] % 100 < SUFFIX_FIRST_SHARE, SPM, PSM)
    form[(count == 0) | (draws[2] % 100 >= 100 - PLAIN_SHARE)] = PLAIN
    form[_marks(data, bounds)[1]] = PLAIN

    moved = form != PLAIN
    sizes = end - start + 3 * MARK * moved
    ends = np.cumsum(sizes)
    begin = ends - sizes
    suffix = end - second
    # Where the three marks of each moved text go: before prefix, suffix and middle.
    marks = np.where(form == SPM, [begin + MARK + suffix, begin, begin + 2 * MARK + suffix + first - start], [begin, begin + MARK + first - start, begin + 2 * MARK + first - start + suffix])
    parts = np.stack([start, first, second], 1)
    to = np.where(moved[:, None], marks[[0, 2, 1]].T + MARK, begin[:, None] + parts - start[:, None])
    out = np.empty(int(sizes.sum()), "u1")
    out[_displaced(len(data), parts.ravel(), (to - parts).ravel())] = data
    for places, mark in zip(marks[:, moved], (PREFIX, SUFFIX, MIDDLE)):
        out[places[:, None] + np.arange(MARK)] = np.frombuffer(mark, "u1")
    characters = np.append(0, np.cumsum(lead))
    return {
        "n": pa.array(count),
        "form": pa.array(FORMS[form]),
        "prefix_chars": pa.array(characters[first] - characters[start], mask=~moved),
        "middle_chars": pa.array(characters[second] - characters[first], mask=~moved),
        "output": _strings(out, np.append(0, ends)),
    }


def restore(data: np.ndarray, bounds: np.ndarray, forms: np.ndarray) -> pa.Array:
    """The texts that a group of outputs, given as bytes and bounds, was made of."""
    moved = forms != FORMS[PLAIN]
    start, end = bounds[:-1], bounds[1:]
    at, text, letter = _marks(data, bounds)
    place = {}
    for mark in (PREFIX, SUFFIX, MIDDLE):
        own = (letter == mark[1]) & moved[text]
        place[mark] = start.copy()
        place[mark][text[own]] = at[own]
    suffix_first = place[SUFFIX] < place[PREFIX]
    sources = np.stack([place[PREFIX], place[MIDDLE], place[SUFFIX]], 1) + MARK
    stops = np.stack([np.where(suffix_first, place[MIDDLE], place[SUFFIX]), end, np.where(suffix_first, place[PREFIX], place[MIDDLE])], 1)
    sources[~moved], stops[~moved] = start[~moved, None], np.stack([end, start, start], 1)[~moved]
    sizes = (stops - sources).ravel()
    ends = np.cumsum(sizes)
    return _strings(data[_displaced(int(sizes.sum()), ends - sizes, sources.ravel() - (ends - sizes))], np.append(0, ends[2::3]))


def infill_examples(text: Column, doc_id: Column, seed: int = 1) -> Column:
    """Struct of `n` (tokens: runs of ASCII letters, or single other characters), `form`
    (plain, psm or spm), `prefix_chars`, `middle_chars` and `output`.

    Cuts and form follow from the seed and the id alone. Empty texts, a share of all texts
    and those that hold a mark themselves stay plain and have no part sizes. A null text is
    empty. Rows without an id share one draw.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * n, 8), 16, 10).cast("long") for n in range(4)]

    @F.arrow_udf("struct<n:long,form:string,prefix_chars:long,middle_chars:long,output:string>")
    def examples(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        numbers = [column.to_numpy(zero_copy_only=False) for column in (a, b, c, d)]
        done = [pa.StructArray.from_arrays(list(found.values()), list(found)) for rows, data, bounds in _groups(texts) for found in [rearrange(data, bounds, [column[rows] for column in numbers])]]
        return pa.concat_arrays(done)

    return examples(F.coalesce(text, F.lit("")), *draws)


def restored_text(output: Column, form: Column) -> Column:
    """The exact text that an example was made of, from its output and form alone."""

    @F.arrow_udf("string")
    def texts(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        names = forms.to_numpy(zero_copy_only=False)
        return pa.concat_arrays([restore(data, bounds, names[rows]) for rows, data, bounds in _groups(outputs)])

    return texts(output, form)
