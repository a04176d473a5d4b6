"""String helpers for comparison keys, trimming, and parsing file and table names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as defined by the XML specification.
WHITESPACE = " \t\r\n"

# A table number is a run of at least six digits inside the table name.
TABLE_NUMBER_PATTERN = "[0-9]{6,}"


def key(text: Column | str) -> Column:
    """Normalize a name or code for comparison: lowercase, no trailing spaces, null if empty."""
    trimmed = F.rtrim(text)
    return F.when(trimmed != "", F.lower(trimmed))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def file_stem(file_name: Column | str) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(file_name, r"\.[^.]*\z", "")


def table_number(table_name: Column | str) -> Column:
    """Extract the first table number from a table name, keeping leading zeros; null if absent."""
    return F.regexp_substr(table_name, F.lit(TABLE_NUMBER_PATTERN))
