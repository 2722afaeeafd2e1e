"""Boilerplate lines: recurring templates go, but for the first; prose stays."""

from __future__ import annotations

from rows import ODD, documents, prose

from tickerflow.llm.templates import drop_recurring_lines


def test_templates_with_variable_fields(spark):
    texts = {n: f"{prose(n, 30)}\nCopyright {1990 + n} by the authors of this site\nOwn line of document number {n}{n} with {prose(n + 99, 9)}" for n in range(10, 40)}
    rows = {row["doc_id"]: row for row in drop_recurring_lines(documents(spark, [*ODD, *texts.items()], line="x", leaf="y", dropped_lines="z")).collect() if row["doc_id"]}
    for doc, text in texts.items():
        lines = text.split("\n")
        kept = rows[doc]["text"].split("\n")
        assert [line for line in lines if line not in kept] == ([] if doc == 10 else [line for line in lines if line.startswith("Copyright")])
        assert rows[doc]["dropped_lines"] == (doc != 10)
        assert (rows[doc]["line"], rows[doc]["leaf"]) == ("x", "y")
    assert {doc: rows[doc]["text"] for doc in range(1, 7)} == dict(row for row in ODD if row[0])


def test_few_documents_keep_their_lines(spark):
    texts = [(n, "the same line in all of these\nanother shared line of text") for n in range(9)]
    assert drop_recurring_lines(documents(spark, texts)).filter("dropped_lines > 0").count() == 0
    assert drop_recurring_lines(documents(spark, [(1, "x")]).limit(0)).count() == 0


def test_two_documents_share_a_long_line(spark):
    long, short = " ".join(f"word{n}" for n in range(50)), " ".join(f"word{n}" for n in range(49))
    texts = [(1, f"first\n{long}\n{short}"), (2, f"{short}\nsecond\n{long}"), (3, long.replace("word7 ", "word8 ")), (4, f"{short} once\n{short} once")]
    rows = {row["doc_id"]: row["text"] for row in drop_recurring_lines(documents(spark, texts)).collect()}
    assert rows == dict(texts) | {2: f"{short}\nsecond"}


def test_lines_that_only_begin_alike_stay(spark):
    names = ["".join(chr(97 + int(digit)) for digit in str(n)) for n in range(100, 160)]
    texts = [(n, f"It was late {name}.\nThere was once {'a an the'.split()[n % 3]} {name} here") for n, name in enumerate(names)]
    assert drop_recurring_lines(documents(spark, texts)).filter("dropped_lines > 0").count() == 0


def test_words_as_fields(spark):
    names = ["".join(chr(97 + int(digit)) for digit in str(n)) for n in range(100, 160)]
    texts = [(n, f"Posted by user {name} in the category {'Music Art'.split()[n % 2]} on day {n}\nWrite to us: {name}@example.org") for n, name in enumerate(names)]
    rows = {row["doc_id"]: row["text"] for row in drop_recurring_lines(documents(spark, texts)).collect()}
    assert "".join(rows[n] for n in range(2, 60)) == ""
