"""Near duplicates against fingerprints and links worked out one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from rows import ODD, documents, prose

from tickerflow.llm.components import connected_components
from tickerflow.llm.simhash import near_duplicates, near_links


def plain_print(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[at : at + 4]) for at in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(found >> bit & 1 for found in hashes) > len(hashes))


def smallest_reachable(nodes: list, linked) -> dict:
    """Each node's smallest reachable node, by spreading labels."""
    low, changed = {node: node for node in nodes}, True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if low[b] < low[a] and linked(a, b):
                    low[a], changed = low[b], True
    return low


def test_documents(spark):
    base = [prose(n, 300) for n in range(12)]
    edited = [text.replace("river", "RIVER", 2).replace("boats", "ships", n % 4) for n, text in enumerate(base)]
    texts = [*ODD[:3], *ODD[4:7], *enumerate(base, 10), *enumerate(edited, 30), *enumerate(base[:5], 50), (70, "one two")]
    rows = near_duplicates(documents(spark, texts, print="x", node="y"), 4, 4).collect()
    prints = {doc: plain_print(text) for doc, text in texts}
    assert {row["doc_id"]: row["print"] % (1 << 64) for row in rows} == prints
    assert {row["doc_id"]: row["component_id"] for row in rows} == smallest_reachable(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(rows) == len(texts)


def test_rows_without_id(spark):
    rows = near_duplicates(documents(spark, [(None, "a b c"), (None, "d e f"), (7, "a b c")]), 4, 4).collect()
    assert sorted((row["doc_id"] or 0, row["component_id"] or 0) for row in rows) == [(0, 0), (0, 7), (7, 7)]
    assert near_duplicates(documents(spark, [(1, "")]).limit(0), 4, 4).count() == 0


@pytest.mark.parametrize("tile_rows", [16, 4096])
def test_no_pair_is_lost(spark, tile_rows):
    pick = random.Random(2)
    seeds = [pick.getrandbits(64) for _ in range(40)]
    prints = sorted({seed ^ sum(1 << bit for bit in pick.sample(range(64), pick.randrange(6))) for seed in seeds for _ in range(12)})
    signed = np.array(prints, "u8").view("i8").tolist()
    table = spark.createDataFrame([(value, node) for node, value in enumerate(signed)], "print long, node long")
    found = {row["node"]: row["component"] for row in connected_components(near_links(table, 4, tile_rows)).collect()}
    expected = smallest_reachable(list(range(len(prints))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {node: found.get(node, node) for node in expected} == expected


def test_long_chain(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    assert connected_components(links).filter("component <> 0").count() == 0
