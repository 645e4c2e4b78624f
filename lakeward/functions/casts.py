"""Lenient text-to-integer casts that give NULL rather than fail.

Spark's ANSI casts raise on bad text, and ``try_cast`` refuses text with a
decimal fraction. Profiling wants the older, forgiving rule: trim spaces, read
an optional sign and digits, drop any decimal fraction toward zero, and give
NULL for anything else or for a value out of range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fraction, or a bare fraction.
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)\z"


def _lenient(col: Column | str, target: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c.cast("string"))
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    whole = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    digits = F.when(whole == "", F.lit("0")).otherwise(whole)
    return F.when(text.rlike(_NUMBER_TEXT), F.concat(sign, digits).try_cast(target))


def lenient_int(col: Column | str) -> Column:
    """Text (or any value) as a 32-bit integer, NULL when it does not read as one."""
    return _lenient(col, "int")


def lenient_bigint(col: Column | str) -> Column:
    """Text (or any value) as a 64-bit integer, NULL when it does not read as one."""
    return _lenient(col, "bigint")
