"""Helpers for building row keys, joining verdicts to documents, and sampling training data.

Operators compute verdicts on narrow rows keyed by ``doc_id`` and ``text_hash``. The hash
distinguishes rows with null or duplicate IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ("doc_id", "text_hash")
_MAX_LABELS = 1000


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` column expressions for a documents table."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def join_verdicts(documents: DataFrame, verdicts: DataFrame, how: str) -> DataFrame:
    """Join documents to ``verdicts`` on ``ROW_KEY``, aliased as ``document`` and ``verdict``.

    Uses a shuffle hash join with ``verdicts`` as the build side to avoid sorting document text.
    """
    join_condition = F.expr(
        "document.doc_id <=> verdict.doc_id AND xxhash64(document.text) = verdict.text_hash"
    )
    return documents.alias("document").join(
        verdicts.hint("shuffle_hash").alias("verdict"), join_condition, how
    )


def drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return documents whose ``ROW_KEY`` is not in ``rejected``, preserving all columns."""
    return join_verdicts(documents, rejected.select(*ROW_KEY), "anti")


def stratified_sample(
    df: DataFrame, label: Column, rows_per_label: int, *columns: Column | str
) -> DataFrame:
    """Sample about ``rows_per_label`` rows per non-null label, with ``columns`` and a ``weight``.

    Labels with at most that many rows are kept in full, and the sample is capped at
    ``rows_per_label`` times the number of labels. ``weight`` is the number of input rows a sampled
    row represents. Rows are selected by a hash of their values, so the sample is deterministic
    regardless of partitioning or task retries.
    """
    counts = df.filter(label.isNotNull()).groupBy(label.alias("label")).count()
    totals = dict(counts.orderBy("label").take(_MAX_LABELS + 1))
    if len(totals) > _MAX_LABELS:
        raise ValueError(f"cannot learn more than {_MAX_LABELS} different labels")
    if not totals:
        return df.select(*columns, F.lit(1.0).alias("weight")).limit(0)

    total = F.map_from_arrays(F.lit(list(totals)), F.lit(list(totals.values())))[label]
    row_hash = F.xxhash64(*df.columns)
    bucket = F.pmod(row_hash, total)
    weight = F.greatest(total / rows_per_label, F.lit(1.0))
    sampled = df.filter(bucket < rows_per_label).select(
        *columns, weight.alias("weight"), F.array(bucket, row_hash).alias("draw")
    )
    return sampled.orderBy("draw").limit(rows_per_label * len(totals)).drop("draw")
