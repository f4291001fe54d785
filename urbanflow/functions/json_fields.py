"""Typed access to fields of a JSON message parsed once into a VARIANT.

A message is parsed with ``try_parse_json`` exactly once; every field is then read
from the variant.  The variant keeps what a struct decode loses: whether a key is
present at all (a missing key and an explicit ``null`` differ) and the JSON type of
each value (a quoted number is a string, not a number).
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON types as reported by ``schema_of_variant`` for scalar values.
INTEGER_TYPES = ("BIGINT",)
NULL_TYPE = "VOID"

# Marks the end of a text while it is parsed; drawn anew per process, so that no text can hold it.
END_MARK = secrets.randbits(52)

# A JSON string, or else a number: what stands outside of strings.
_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*)'


def parse(value: Column | str) -> Column:
    """Parse text that is one JSON value into a VARIANT; null for any other text.

    The parser stops after the first value and ignores what follows.  The text is
    therefore parsed as the first of exactly two array elements, the second a known mark.
    """
    col = F.col(value) if isinstance(value, str) else value
    parsed = F.array(F.try_parse_json(F.concat(F.lit("["), col, F.lit(f",{END_MARK}]"))))
    whole = lambda v: (field(v, "$[1]", "bigint") == END_MARK) & field(v, "$[2]").isNull()
    return F.get(F.transform(parsed, lambda v: F.when(whole(v), field(v, "$[0]"))), 0)


def field(v: Column, path: str, type_: str = "variant") -> Column:
    """Value at ``path`` (``$.a.b``) cast to ``type_``; null when missing or not castable."""
    return F.try_variant_get(v, path, type_)


def present(v: Column, path: str) -> Column:
    """True when the key path exists, even if it holds JSON null."""
    return field(v, path).isNotNull()


def json_type(v: Column, path: str) -> Column:
    """JSON type name of the value at ``path`` (``BIGINT``, ``STRING``, ``VOID``...)."""
    return F.schema_of_variant(field(v, path))


def is_json_null(v: Column, path: str) -> Column:
    return json_type(v, path) == F.lit(NULL_TYPE)


def is_number_type(t: Column) -> Column:
    """True for a JSON number: integer, decimal or double."""
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def integer_ok(v: Column, path: str) -> Column:
    """A present key holding a JSON integer that fits 64 bits, or null."""
    t = json_type(v, path)
    return t.isin("BIGINT", NULL_TYPE)


def number_ok(v: Column, path: str) -> Column:
    """A present key holding a JSON number, or null."""
    t = json_type(v, path)
    return is_number_type(t) | (t == F.lit(NULL_TYPE))


def boolean_ok(v: Column, path: str) -> Column:
    t = json_type(v, path)
    return t.isin("BOOLEAN", NULL_TYPE)


def text(v: Column, path: str) -> Column:
    """A string field: the string itself, or the JSON text of a non-string value."""
    return field(v, path, "string")


def _member(value: Column, names: list[str]) -> Column:
    """A member's text as ``from_json`` reads it."""
    schema = "string"
    for name in reversed(names):
        schema = f"struct<`{name}`: {schema}>"
    member = F.from_json(value, schema)
    for name in names:
        member = member[name]
    return member


def json_text(v: Column, value: Column | str, path: str) -> Column:
    """Like ``text``, but a number keeps its digits as written (``1.50``, not ``1.5``) and an object its member order.

    The variant has neither, so the message text ``value`` is read again where there is such a value.
    Numbers are put in quotes first, which keeps their digits.
    """
    names, value = path.split(".")[1:], F.col(value) if isinstance(value, str) else value
    # Each match gets two control characters, which JSON text cannot hold: side by side after a string, around a number.
    marked = F.regexp_replace(value, _STRING_OR_NUMBER, "$1\x01$2\x01")
    quoted = F.translate(F.replace(marked, F.lit("\x01\x01"), F.lit("")), "\x01", '"')
    kind = json_type(v, path)
    return (
        F.when(is_number_type(kind) & (kind != "BIGINT"), _member(quoted, names))
        .when(kind.rlike("^(OBJECT|ARRAY)"), _member(value, names)).otherwise(text(v, path))
    )


def numbers_array(v: Column, path: str, min_len: int = 0) -> tuple[Column, Column]:
    """An array of JSON numbers at ``path``: (ok, array<double>).

    Quoted ordinates, nulls and nested arrays make ``ok`` false.
    """
    elems = field(v, path, "array<variant>")
    ok = (
        elems.isNotNull()
        & (F.size(elems) >= min_len)
        & F.forall(elems, lambda e: is_number_type(F.schema_of_variant(e)))
    )
    return ok, field(v, path, "array<double>")


def vertex_array(v: Column, path: str) -> tuple[Column, Column]:
    """An array of vertices, each an array of at least two JSON numbers: (ok, array<array<double>>)."""
    lines = field(v, path, "array<array<variant>>")
    ok = lines.isNotNull() & F.forall(
        lines,
        lambda p: (F.size(p) >= 2)
        & F.forall(p, lambda e: is_number_type(F.schema_of_variant(e))),
    )
    return ok, field(v, path, "array<array<double>>")
