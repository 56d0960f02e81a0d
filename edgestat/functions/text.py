"""Text helpers for positional log fields, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string patterns. Spark's rlike searches, so every pattern is anchored.
DIGITS = r"^[0-9]+$"
# digits, an optional decimal point, optional digits: "12", "12.5", "12."
NUMBER = r"^[0-9]+\.?[0-9]*$"
# digits followed by any run of digits and dots (the looser ZTE landing check)
DIGITS_AND_DOTS = r"^[0-9]+[.0-9]*$"

# Tokens that vendors write for a missing measure, compared after trimming
# and upper-casing.
NULL_TOKENS = ("", "NIL", "NULL", "-")


def java_trim(c: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs,
    control characters), like Java's ``String.trim``; Spark's ``trim`` only
    removes spaces."""
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def split_fields(c: Column, delimiter_regex: str) -> Column:
    """Split like Java's ``String.split``: leading and inner empty fields are
    kept, trailing empty fields are dropped."""
    return F.split(F.regexp_replace(c, f"(?:{delimiter_regex})+$", ""), delimiter_regex)


def field(fields: Column, i: int) -> Column:
    """Zero-based field ``i``, or null when the line is shorter."""
    return F.get(fields, i)


def matches(c: Column, pattern: str) -> Column:
    """True when ``c`` matches ``pattern``; false (not null) for a null ``c``."""
    return F.coalesce(c.rlike(pattern), F.lit(False))


def is_null_token(c: Column) -> Column:
    """Null, blank, ``NIL``/``NULL`` in any case, or ``-``, after trimming."""
    return c.isNull() | F.upper(java_trim(c)).isin(*NULL_TOKENS)


def number_or_zero(c: Column, pattern: str = NUMBER) -> Column:
    """The value as a double when it matches ``pattern``, else 0."""
    return F.when(matches(c, pattern), c.try_cast("double")).otherwise(F.lit(0.0))


def measure_or_zero(c: Column, pattern: str = DIGITS) -> Column:
    """0 for a null token or a value that fails ``pattern``, else the double."""
    return F.when(is_null_token(c), F.lit(0.0)).otherwise(number_or_zero(c, pattern))


def before_colon(c: Column) -> Column:
    """``host:port`` -> ``host``; text without a colon is unchanged."""
    return F.substring_index(c, ":", 1)


def contains(c: Column, text: str) -> Column:
    return F.coalesce(c.contains(text), F.lit(False))


def starts_with(c: Column, prefix: str) -> Column:
    return F.coalesce(c.startswith(prefix), F.lit(False))


def flag(cond: Column) -> Column:
    """A null-safe 0/1 integer flag, so flags can be summed."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))
