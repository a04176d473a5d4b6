"""Strict parsers for the numbers, timestamps and booleans in a document.

Spark's casts accept more than the file format does (``1e3``, ``2025-1-1``), so each parser
validates the format first. Invalid values become null instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feltlake.functions.text import null_if_empty, strip
from feltlake.schemas import MONEY, MONEY_TOTAL

_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_INTEGER_PATTERN = rf"\A{_WHITESPACE_PATTERN}[+-]?[0-9]+{_WHITESPACE_PATTERN}\z"
_DECIMAL_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}[+-]?[0-9]+(?:\.[0-9]+)?{_WHITESPACE_PATTERN}\z"
)
_TIMESTAMP_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}(?!0000)"
    r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:(?<=\.\d{6})\d+)?"
    rf"(?:Z|[+-]\d\d:\d\d)?{_WHITESPACE_PATTERN}\z"
)
_NUMBER_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    MONEY: _DECIMAL_PATTERN,
}


def read_value(text: Column, kind: str) -> Column:
    """Parse ``text`` as a string, int, bigint, money or ``timestamp_ntz``.

    Money is rounded half away from zero. Timestamps are truncated to microseconds, and their offset
    is dropped because the game's time zone is unknown.
    """
    if kind == "string":
        return null_if_empty(text)
    if kind == "timestamp_ntz":
        return F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast(kind)
    return F.when(text.rlike(_NUMBER_PATTERNS[kind]), text.try_cast(kind))


def is_invalid_value(text: Column, kind: str) -> Column:
    """Check whether ``text`` fails to parse as ``kind``. Null and blank values count as valid."""
    return text.isNotNull() & read_value(text, kind).isNull() & (strip(text) != "")


def is_true(text: Column) -> Column:
    """Parse a boolean flag: only ``true`` (in any case) is true; ``1`` and null are false."""
    return F.lower(F.rtrim(text)).eqNullSafe("true")


def sum_money(amount: Column | str) -> Column:
    """Sum a money column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def matching_labels(**conditions: Column) -> Column:
    """Return an array of the labels whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )
