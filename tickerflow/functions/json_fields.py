"""Exact, typed reading of JSON text with Spark's VARIANT functions.

`from_json` cannot tell `"price": 12.5` from `"price": "12.5"`, nor a number from
a string in a text field, and it returns partial rows for broken input. Parsing
once into a VARIANT keeps the JSON kind of every value, so each field can be
checked for the right kind and converted exactly, all in JVM expressions.

A field spec maps an output name to (json path, kind). Kinds:

* ``string``     JSON string
* ``decimal``    JSON number, or a string holding a decimal number; rounded
                 half-up to the target scale, must fit the target type
* ``integer``    JSON integer, or a string of digits; must fit 64 bits
* ``long``       JSON integer only; must fit 64 bits
* ``double``     any JSON number, read as a double
* ``wall_time``  string ``yyyy-MM-dd HH:mm:ss``, read as TIMESTAMP_NTZ
* ``object``     JSON object (the value is kept as a VARIANT)

A JSON ``null`` and an absent field both read as SQL NULL and are never the
wrong kind.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_KINDS = INTEGER_KINDS + ["FLOAT", "DOUBLE"]

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DIGITS_TEXT = r"^[0-9]+\z"
WALL_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


@dataclass(frozen=True)
class Field:
    path: str
    kind: str
    sql_type: str | None = None


def parse(text: Column) -> Column:
    """VARIANT of the text, or NULL when it is not JSON (empty, broken, NUL bytes)."""
    return F.try_parse_json(text)


def kind_of(v: Column) -> Column:
    """The variant's type name (`STRING`, `BIGINT`, `DECIMAL(6,4)`, `OBJECT<..>`, `VOID` for
    JSON null), or NULL for a missing value."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind_of(v).startswith("OBJECT<"), F.lit(False))


def at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def read_as(field: Field) -> str:
    """The SQL type as which a field's value is read from its variant."""
    return {"string": "string", "wall_time": "string", "double": "double",
            "decimal": field.sql_type or "decimal(18,4)"}.get(field.kind, "bigint")


def field_value(field: Field, sub: Column, kind: Column, read: Column) -> Column:
    """A field's value, NULL when it has the wrong kind, from its variant, the variant's
    kind and what it reads as."""
    is_text = kind == "STRING"
    if field.kind == "string":
        return F.when(is_text, read)
    if field.kind == "decimal":
        is_number = kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL(")
        text = F.try_variant_get(sub, "$", "string")
        return F.when(is_number | (is_text & text.rlike(DECIMAL_TEXT)), read)
    if field.kind in ("integer", "long"):
        value = F.when(kind.isin(*INTEGER_KINDS) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$"), read)
        if field.kind == "long":
            return value
        text = F.try_variant_get(sub, "$", "string")
        return value.when(is_text & text.rlike(DIGITS_TEXT), text.try_cast("bigint"))
    if field.kind == "double":
        return F.when(kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL("), read)
    if field.kind == "wall_time":
        return F.when(is_text & read.rlike(WALL_TIME_TEXT), read.try_cast("timestamp_ntz"))
    if field.kind == "object":
        return F.when(kind.startswith("OBJECT<"), F.lit(True))
    raise ValueError(f"unknown field kind {field.kind!r}")


def with_fields(df: DataFrame, v: str, spec: dict[str, Field]) -> tuple[DataFrame, dict[str, Column], Column, Column]:
    """(rows with helper columns, value of each field, whether it is an object, whether every
    field has the right kind) for the variant column `v`. Only a present, non-null value can
    have the wrong kind.

    Each step reads the columns of the one before: as one expression, every mention of a
    field would look it up in the message again, which takes several times as long. The
    value of an `object` field is only true.
    """
    df = df.select("*", *[at(F.col(v), f.path).alias(f"{v}_at_{n}") for n, f in spec.items()])
    df = df.select("*", *[kind_of(F.col(f"{v}_at_{n}")).alias(f"{v}_kind_{n}") for n in spec],
                   *[F.try_variant_get(f"{v}_at_{n}", "$", read_as(f)).alias(f"{v}_read_{n}")
                     for n, f in spec.items() if f.kind != "object"])
    df = df.select("*", *[field_value(f, F.col(f"{v}_at_{n}"), F.col(f"{v}_kind_{n}"),
                                      F.col(f"{v}_read_{n}") if f.kind != "object" else None).alias(f"{v}_value_{n}")
                          for n, f in spec.items()])
    values = {n: F.col(f"{v}_value_{n}") for n in spec}
    # Text of the right kind always reads, so text fields that nobody asks for are not read.
    wrong = [F.coalesce(~F.col(f"{v}_kind_{n}").isin("STRING", "VOID"), F.lit(False)) if f.kind == "string"
             else values[n].isNull() & F.coalesce(F.col(f"{v}_kind_{n}") != "VOID", F.lit(False))
             for n, f in spec.items()]
    # A field that was found proves an object, which spares naming the whole message's type.
    found = F.coalesce(*[F.col(f"{v}_at_{n}") for n in spec]).isNotNull()
    return df, values, found | is_object(F.col(v)), ~reduce(Column.__or__, wrong)


def object_keys(v: Column, path: str = "$") -> Column:
    """Keys of the object at path (empty array when it is not an object)."""
    keys = F.map_keys(F.try_variant_get(v, path, "map<string,variant>"))
    return F.coalesce(keys, F.array().cast("array<string>"))


def unknown_keys(v: Column, known: list[str], path: str = "$", prefix: str = "") -> Column:
    """Keys of the object at path that are not in `known`, each prefixed."""
    known_arr = F.array(*[F.lit(k) for k in known])
    extra = F.array_except(object_keys(v, path), known_arr)
    if prefix:
        extra = F.transform(extra, lambda k: F.concat(F.lit(prefix), k))
    return extra
