"""Fill-in-the-middle examples against a plain version for single texts."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from rows import ODD, documents

from tickerflow.llm import documents as jobs
from tickerflow.llm import infilling


def plain_example(doc: int | None, text: str) -> tuple:
    digest = sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    draws = [int(digest[8 * n : 8 * n + 8], 16) for n in range(4)]
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    first, second = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:first], tokens[first:second], tokens[second:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("group_bytes", [5, 100, 1 << 22])
def test_random_texts(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(infilling, "GROUP_BYTES", group_bytes)
    pick = random.Random(2)
    texts = ["".join(pick.choices(letters, k=pick.randrange(12))) for letters in ("ab ", "<PSM>a", "é漢😀a1 ", "Zz\n") for _ in range(500)]
    rows = [*ODD, *enumerate(texts, 10)]
    made = infilling.infill_examples("text", F.col("doc_id"))
    table = documents(spark, rows, output="x").select("doc_id", "text", made.alias("made"))
    found = table.select("doc_id", "text", "made.*", infilling.restored_text("made.output", "made.form").alias("back")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row)[2:7] == plain_example(row["doc_id"], row["text"] or "")
        assert row["back"] == (row["text"] or "")


def test_digests_of_a_folder(spark, tmp_path):
    documents(spark, texts := [*ODD[:4], *ODD[6:]], form="x").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in jobs.infilling_examples(spark, str(tmp_path)).collect()}
    for doc, text in texts:
        *values, output = plain_example(doc, text or "")
        row = found[doc]
        assert [row["n"], row["form"], row["prefix_chars"], row["middle_chars"]] == values
        assert row["output_sha256"] == sha256(output.encode()).hexdigest()
        assert row["restored_sha256"] == sha256((text or "").encode()).hexdigest()
