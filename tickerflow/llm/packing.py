"""Packing of documents' pieces into as few fixed-length sequences as possible.

Pieces are dealt evenly to groups of about `group_bins` sequences, so the work spreads and
no task grows with the corpus; a group wastes half a sequence on average. Within a group,
best-fit decreasing makes a first packing and a local search improves it: documents of an
underfull sequence are moved, or exchanged one for one or two for one, whenever the sum of
the squared fills rises, until sequences fall empty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

GROUP_BINS = 1024


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Each piece's bin: longest piece first, into the fullest bin that still holds it."""
    bins, count, open_ = np.zeros(len(lengths), "i8"), 0, defaultdict(list)
    rooms = 0  # bit r is set while some bin has room r
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = open_[room].pop()
            if not open_[room]:
                rooms ^= 1 << room
        else:
            room, at, count = capacity, count, count + 1
        bins[piece] = at
        open_[room - length].append(at)
        rooms |= 1 << (room - length)
    return bins


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empties underfull bins by moves and exchanges that raise the sum of squared fills."""
    bins = bins.copy()
    count = int(bins.max()) + 1
    fill = np.bincount(bins, lengths, count).astype("i8")
    least = -(-int(lengths.sum()) // capacity)
    # A blank of length 0 in each bin stands for taking nothing in return.
    sizes, home = np.append(lengths, np.zeros(count, "i8")), np.append(bins, np.arange(count))
    emptied = True
    while emptied and np.count_nonzero(fill) > least:
        emptied = False
        for low in np.argsort(fill, kind="stable").tolist():
            while 0 < fill[low] < capacity and (swap := _best_swap(sizes, home, fill, low, capacity, len(lengths))):
                given, taken = swap
                to = home[taken]
                gain = int(sizes[list(given)].sum() - sizes[taken])
                home[list(given)] = to
                if taken < len(lengths):
                    home[taken] = low
                fill[to] += gain
                fill[low] -= gain
                emptied |= fill[low] == 0
            if np.count_nonzero(fill) <= least:
                break
    return home[: len(lengths)]


def _best_swap(sizes: np.ndarray, home: np.ndarray, fill: np.ndarray, low: int, capacity: int, real: int) -> tuple[tuple[int, ...], int] | None:
    """One or two pieces of the bin `low` and the piece or blank of a fuller bin that they
    are best exchanged for; None if no exchange raises the sum of squares.

    Pieces of one length in equally full bins are alike, so only one of them is looked at.
    """
    own: dict[int, tuple[int, ...]] = {}
    pieces = {int(sizes[piece]): piece for piece in np.flatnonzero(home[:real] == low).tolist()}
    twice = {int(sizes[piece]): piece for piece in np.flatnonzero(home[:real] == low).tolist() if pieces[int(sizes[piece])] != piece}
    for one, two in [*combinations(pieces.items(), 2), *((item, (item[0], pieces[item[0]])) for item in twice.items())]:
        own[one[0] + two[0]] = (one[1], two[1])
    own |= {length: (piece,) for length, piece in pieces.items()}

    fills = np.unique(fill[(fill >= fill[low]) & (fill < capacity)])
    others = fill[home]
    open_ = np.flatnonzero((others >= fill[low]) & (others < capacity) & (home != low))
    there = np.zeros((len(fills), capacity + 1), bool)
    there[np.searchsorted(fills, others[open_]), sizes[open_]] = True
    known = np.flatnonzero(there)
    if not len(known):
        return None
    # For each sum of own pieces and each fill: the shortest piece that leaves the bin no fuller than full.
    sums, row = np.array(list(own), "i8")[:, None], np.arange(len(fills)) * (capacity + 1)
    at = np.searchsorted(known, row + np.maximum(sums - (capacity - fills), 0))
    found = known[at.clip(max=len(known) - 1)] - row
    gain = np.where((at < len(known)) & (found >= 0) & (found < sums), sums - found, 0)
    value = gain * (fills - fill[low] + gain)
    best = int(value.argmax())
    if value.flat[best] <= 0:
        return None
    given, level = divmod(best, len(fills))
    taken = open_[(sizes[open_] == found[given, level]) & (others[open_] == fills[level])][0]
    return own[int(sums[given, 0])], int(taken)


def pack(pieces: DataFrame, capacity: int, length_col: str = "length", group_bins: int = GROUP_BINS) -> DataFrame:
    """Adds `sequence_id` and `offset` to each piece, whose length is at most the capacity.

    Other columns pass through. Pieces of null length count as empty. `pieces` is read
    more than once and must give the same rows in the same order each time, as a
    checkpoint or a written table does.
    """
    length = F.coalesce(F.col(length_col), F.lit(0)).cast("long")
    total = pieces.agg(F.sum(length)).first()[0] or 0
    groups = max(1, round(total / (capacity * group_bins)))
    dealt = pieces.withColumn("sequence_id", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    fields = [field for field in pieces.schema if field.name not in ("sequence_id", "offset")]
    schema = StructType([*fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack_group(group: pa.Table) -> pa.Table:
        lengths = group[length_col].fill_null(0).to_numpy().astype("i8")
        bins = improve(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        starts = np.cumsum(lengths[order]) - lengths[order]
        offsets = np.empty(len(bins), "i8")
        offsets[order] = starts - starts[np.searchsorted(bins[order], bins[order])]
        numbers = (group["sequence_id"].to_numpy() << 32) + bins
        kept = [group[field.name] for field in fields]
        return pa.table([*kept, pa.array(numbers), pa.array(offsets)], names=schema.names)

    columns = [F.col(f"`{field.name}`") for field in fields]
    return dealt.select(*columns, "sequence_id").groupBy("sequence_id").applyInArrow(pack_group, schema)
