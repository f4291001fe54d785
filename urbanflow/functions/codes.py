"""Coercion of state codes and numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or exponent notation: "8", "-1", "0.5", ".5", "8e0", "1.5E-3".
PLAIN_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ASCII_DIGITS = r"\A[0-9]+\z"


def state_code(raw: Column, json_type: Column | None = None) -> Column:
    """Integer state code.

    ASCII-digit text gives its value (leading zeros allowed, no range check) and any
    other text gives 0.  With ``json_type`` given, a JSON integer gives itself and any
    other non-text JSON value gives 0.  Null stays null, and digit text beyond 64 bits
    gives null, so the caller can reject both.
    """
    from_text = F.when(F.regexp_like(raw, F.lit(ASCII_DIGITS)), raw.try_cast("bigint")).otherwise(
        F.lit(0).cast("bigint")
    )
    if json_type is None:
        return F.when(raw.isNotNull(), from_text)
    return (
        F.when(json_type == "BIGINT", raw.try_cast("bigint"))
        .when(json_type == "STRING", from_text)
        .when(json_type.isNull() | (json_type == "VOID"), F.lit(None).cast("bigint"))
        .otherwise(F.lit(0).cast("bigint"))
    )


def number_from_text(raw: Column, trim: bool = False) -> Column:
    """Double from plain decimal/exponent text; null for anything else ("n/a", "", "1,5", "1d")."""
    s = F.trim(raw, F.lit(" ")) if trim else raw
    return F.when(F.regexp_like(s, F.lit(PLAIN_NUMBER)), s.try_cast("double"))
