"""Line-level deduplication across documents.

Only line hashes are shuffled. They are range-partitioned and sorted by hash, document and position
to avoid skew: a line shared by a third of all documents is spread over a third of the tasks. Each
task streams through its partition, tracking only the first document for the current hash. The
result is a run-length encoded bitmap per document, which is applied to the text separately.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feltlake.llm.expressions import let, clean_text
from feltlake.llm.rows import ROW_KEY, join_verdicts, row_key_columns
from feltlake.plans.scratch import spill
from feltlake.plans.skew import lookup_join

MIN_KEY_CHARS = 10

# Use two 64-bit hashes to avoid collisions across trillions of lines.
_HASH_COLUMNS = ("high", "low")
_MAX_DOC_ID = 2**63 - 1


def compute_keep_bitmaps(
    documents: DataFrame, min_key_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Compute which lines to keep in each document.

    Returns ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep``, which lists the runs
    of retained lines by zero-based ``start`` and ``length``.

    The deduplication key is the line with ASCII whitespace trimmed and A to Z lowercased. Keys of
    at least ``min_key_chars`` are kept only in the smallest ``doc_id`` containing them, including
    any repeats within that document.

    Null or empty text counts as one empty line. Duplicate rows share one output row. Rows with the
    same ``doc_id`` are not deduplicated against each other, and a null ``doc_id`` sorts last. Line
    counts are unlimited. Other columns are ignored, and empty input produces empty output.
    """
    lines = spill(_hash_lines(documents, min_key_chars))
    dropped = (
        _find_duplicate_lines(lines.filter("is_long"))
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )
    line_counts = lines.filter("position = 0").select(*ROW_KEY, "n_lines").distinct()
    dropped_positions = F.coalesce("dropped", F.array().cast("array<int>"))
    return lookup_join(line_counts, dropped, ROW_KEY, match_nulls=True).select(
        *ROW_KEY,
        F.col("n_lines").cast("bigint"),
        F.size(dropped_positions).cast("bigint").alias("n_dropped"),
        _compute_kept_runs(dropped_positions, F.col("n_lines")).alias("keep"),
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row as a ``document`` struct with ``n_lines``, ``n_dropped`` and ``kept_text``."""

    def build_kept_text(lines: Column) -> Column:
        runs = F.transform(
            "verdict.keep", lambda run: F.slice(lines, run.start + 1, run.length)
        )
        return F.array_join(F.flatten(runs), "\n")

    return join_verdicts(documents, bitmaps, "inner").select(
        F.struct("document.*").alias("document"),
        "verdict.n_lines",
        "verdict.n_dropped",
        let(F.split(clean_text("document.text"), "\n"), build_kept_text).alias(
            "kept_text"
        ),
    )


def drop_repeated_lines(
    documents: DataFrame, min_key_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Remove lines seen in earlier documents, updating ``text`` and, if present, ``n_chars``.

    All rows and columns are preserved. A document whose lines are all dropped has empty text.
    """
    original = F.col("document")
    updated = original.withField("text", F.col("kept_text"))
    if "n_chars" in documents.columns:
        n_chars = F.length("kept_text").cast(documents.schema["n_chars"].dataType)
        updated = updated.withField("n_chars", n_chars)
    deduplicated = apply_bitmaps(
        documents, compute_keep_bitmaps(documents, min_key_chars)
    )
    output_row = F.when(F.col("n_dropped") > 0, updated).otherwise(original)
    return deduplicated.select(F.inline(F.array(output_row)))


def _hash_lines(documents: DataFrame, min_key_chars: int) -> DataFrame:
    """Hash lines that are long enough to deduplicate, plus the first line of every document."""
    trimmed = F.btrim(F.col("line"), F.lit(string.whitespace))
    key = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return (
        documents.select(
            *row_key_columns(), F.split(clean_text("text"), "\n").alias("lines")
        )
        .select(*ROW_KEY, "lines", F.size("lines").alias("n_lines"))
        .select(
            *ROW_KEY, "n_lines", F.posexplode_outer("lines").alias("position", "line")
        )
        .withColumns({"key": key, "is_long": F.length(trimmed) >= min_key_chars})
        .filter("is_long OR position = 0")
        .withColumns({"high": F.xxhash64("key"), "low": F.xxhash64(F.lit(1), "key")})
        .drop("line", "key")
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return ``ROW_KEY`` and ``position`` for lines whose hash occurs in an earlier document."""
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))
    ranked = lines.select(*_HASH_COLUMNS, rank.alias("rank"), "position", *ROW_KEY)
    sort_keys = [*_HASH_COLUMNS, "rank", "position"]
    schema = (
        StructType(list(ranked.schema))
        .add("first_rank", "long")
        .add("at_edge", "boolean")
    )
    candidates = spill(
        ranked.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(_scan, schema)
    )
    # Each partition has two boundary hashes, which may first occur in an earlier partition.
    boundaries = candidates.filter("at_edge")
    min_ranks = boundaries.groupBy(*_HASH_COLUMNS).agg(
        F.min("first_rank").alias("owner")
    )
    boundary_dups = (
        boundaries.filter("rank = first_rank")
        .join(min_ranks, list(_HASH_COLUMNS))
        .filter("rank > owner")
    )
    local_dups = candidates.filter("rank > first_rank")
    return local_dups.select(*ROW_KEY, "position").union(
        boundary_dups.select(*ROW_KEY, "position")
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's duplicates, all lines with its first hash, and its last line."""
    last_line = None
    last_hash = None
    first_rank = 0
    n_prior_hashes = 0
    for batch in filter(len, batches):
        high, low, rank = (batch[name].to_numpy() for name in (*_HASH_COLUMNS, "rank"))
        hash_changed = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        is_new_hash = np.append((high[0], low[0]) != last_hash, hash_changed)
        n_new_hashes = is_new_hash.cumsum()
        first_ranks = np.append(first_rank, rank[is_new_hash])[n_new_hashes]
        at_boundary = n_prior_hashes + n_new_hashes == 1

        annotated = batch.append_column("first_rank", pa.array(first_ranks))
        output_mask = at_boundary | (rank > first_ranks)
        yield annotated.append_column("at_edge", pa.array(at_boundary)).filter(
            output_mask
        )
        last_line = annotated.slice(len(batch) - 1)
        last_hash = (high[-1], low[-1])
        first_rank = first_ranks[-1]
        n_prior_hashes = n_prior_hashes + n_new_hashes[-1]
    if last_line is not None:
        yield last_line.append_column("at_edge", pa.array([True]))


def _compute_kept_runs(dropped_positions: Column, n_lines: Column) -> Column:
    runs = F.zip_with(
        F.array_prepend(dropped_positions, -1),
        F.array_append(dropped_positions, n_lines),
        lambda prev_dropped, next_dropped: F.struct(
            (prev_dropped + 1).alias("start"),
            (next_dropped - prev_dropped - 1).alias("length"),
        ),
    )
    return F.filter(runs, lambda run: run.length > 0)
