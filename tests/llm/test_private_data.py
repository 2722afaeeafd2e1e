"""Personal data: the rules against plain patterns, the field on lines it has not seen."""

from __future__ import annotations

import re

import pytest
from rows import ODD, documents

from tickerflow.llm.private_data import find_private_data, labelled_lines, luhn, mask_private_data, rule_spans, train

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: All made up for the tests.
TEXTS = [
    "a@b@c.example.org, x.y+z@mail.example.com. @none.example @ a@b",
    "1.2.3.4.5.6.7.8 300.1.1.1.2 001.002.003.0004 1.2.3 12.34.56.78.",
    "4111 1111 1111 1111 4111-1111-1111-1112 41111111111111111111111 0000000000000",
    "+1 (212) 555-0147 +12345678 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 +44..20 7946 0018- x",
    "5500-0000-0000-0004 +49 30 90182 0155 root@10.20.30.40 10.20.30.40@mail.example.org",
    "a." * 2000 + "@" + "b." * 2000 + " " + "1." * 3000 + "1" * 3000,
]


def by_pattern(text: str) -> list[tuple[str, int, int]]:
    digits = lambda found: re.sub("[^0-9]", "", found[0])
    passes = {
        "email": lambda found: True,
        "ip": lambda found: all(int(part) <= 255 for part in found[0].split(".")),
        "card": lambda found: 13 <= len(digits(found)) <= 19 and luhn(digits(found)),
        "phone": lambda found: 9 <= len(digits(found)) <= 15,
    }
    return [(kind, *found.span()) for kind, pattern in PATTERNS.items() for found in re.finditer(pattern, text) if passes[kind](found)]


@pytest.fixture(scope="module")
def field(spark):
    return train(labelled_lines(spark))


@pytest.mark.parametrize("text", TEXTS)
def test_rules_equal_patterns(text):
    assert rule_spans(text) == by_pattern(text)


def test_spans_of_table(spark, field):
    rows = documents(spark, [*ODD, *enumerate(TEXTS, 10)]).select("doc_id", "text", find_private_data("text", field).alias("found")).collect()
    assert len(rows) == len(ODD) + len(TEXTS)
    for row in rows:
        base = [tuple(span) for span in row["found"]["base"]]
        assert base == by_pattern(row["text"] or "")
        assert set(base) <= {tuple(span) for span in row["found"]["spans"]}


def test_field_adds_what_rules_miss(spark, field):
    unseen = [(1, "call (512) 555-0188 at once"), (2, "write to zoë.k@example.net today"), (3, "in 1987 about 45,000 people came")]
    masked = {row["doc_id"]: row["masked"] for row in documents(spark, [*unseen, (4, None)]).select("doc_id", mask_private_data("text", field).alias("masked")).collect()}
    assert masked == {1: "call [phone] at once", 2: "write to [email] today", 3: unseen[2][1], 4: None}
