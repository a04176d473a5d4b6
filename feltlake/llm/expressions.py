"""Column expressions on texts and their words, made of built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(column: str) -> Column:
    """The text in a column; a null becomes the empty text and a broken byte becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, even where ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def word_hashes(text: Column, pattern: str) -> Column:
    """A 64-bit hash of each match of ``pattern``, in order."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 0), lambda word: F.xxhash64(word)
    )


def shingle_hashes(words: Column, length: int) -> Column:
    """A hash of each run of ``length`` words, in order. Fewer words make one shingle together."""

    def shingles(bound: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(bound) - length)
        runs = F.transform(
            starts, lambda i: F.xxhash64(*(bound[i + k] for k in range(length)))
        )
        return F.when(F.size(bound) >= length, runs).otherwise(
            F.array(F.xxhash64(bound))
        )

    return let(words, shingles)


def array_sum(values: Column) -> Column:
    """The sum of an array of doubles; 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def logistic(log_odds: Column) -> Column:
    """The probability with the given log-odds."""
    return 1 / (1 + F.exp(-log_odds))
