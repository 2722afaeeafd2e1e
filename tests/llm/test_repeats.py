"""Repeated passages against a plain search of every string."""

from __future__ import annotations

from hashlib import sha256

from rows import ODD, documents, prose

from tickerflow.llm.repeats import remove_repeats


def plain_removal(texts: list[tuple[int, str | None]], length: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for doc, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            part = data[at : at + length]
            if part in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(part)
        spans = sum(1 for a, b in zip(b"\0" + gone, gone) if b and not a)
        out[doc] = (sum(gone), spans, sha256(bytes(byte for byte, cut in zip(data, gone) if not cut)).hexdigest())
    return out


def check(spark, texts, length=100):
    rows = remove_repeats(documents(spark, texts, start="x", kept="y"), length).collect()
    assert len(rows) == len(texts)
    assert {row["doc_id"]: (row["n_removed"], row["n_spans"], sha256(row["kept"]).hexdigest()) for row in rows} == plain_removal(texts, length)


def test_repeats_across_and_inside_documents(spark):
    shared, other = prose(100, 40), prose(101, 300)
    texts = [(n, prose(n, 60) + shared + prose(n + 50, 30)) for n in range(20, 40)]
    texts += [(40, other), (41, other), (42, other[:700] + "?" + other[701:]), (43, other[:99]), (44, other[:100]), (45, other[57:300] + other[57:301])]
    texts += [(46, "a" * 500), (47, "b" + "a" * 101), (48, "ab" * 300), (49, "é漢" * 200), (50, shared + shared), (51, "x" + shared)]
    check(spark, [*ODD[:3], *ODD[6:7], *texts])


def test_very_long_repeated_text(spark):
    check(spark, [ODD[7], (7, "word " * 3000 + "end")])


def test_common_phrase_in_many_surroundings(spark):
    phrase, sides = prose(300, 40)[:90], [prose(n, 8) for n in range(301, 306)]
    texts = [(7 * a + b, prose(a, 20) + left + phrase + right) for a, left in enumerate(sides) for b, right in enumerate(sides)]
    check(spark, texts)


def test_small_length_and_odd_rows(spark):
    check(spark, [(n, prose(n, 100)) for n in range(30)], 32)
    rows = remove_repeats(documents(spark, [(None, "n" * 150), (None, None), (4, "n" * 100), (4, "n" * 100)])).collect()
    assert sorted((row["doc_id"] or 0, row["n_bytes"], row["n_removed"]) for row in rows) == [(0, 0, 0), (0, 150, 149), (4, 100, 100), (4, 100, 100)]
    assert remove_repeats(documents(spark, [(1, "x")]).limit(0)).count() == 0


def test_repeated_rows_do_not_cover_each_other(spark):
    own, inner = prose(200, 60), prose(201, 40)
    texts = [(1, own), (2, inner + "-" + inner), (3, own[:150] + "?" + own[151:])]
    rows = remove_repeats(documents(spark, texts * 3)).collect()
    assert len(rows) == 9
    assert {(row["doc_id"], row["n_removed"], row["n_spans"], sha256(row["kept"]).hexdigest()) for row in rows} == {(doc, *found) for doc, found in plain_removal(texts, 100).items()}
