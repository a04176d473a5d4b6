"""Skew-resistant joins and per-key deduplication."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feltlake.plans.scratch import spill

# Expected number of sampled rows for a group at the size threshold.
_EXPECTED_SAMPLE_HITS = 50
# A fact row has a few numeric columns; broadcast up to 20 MB of them.
BYTES_PER_FACT = 40
_MAX_BROADCAST_ROWS = 500_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with unique keys.

    Adaptive query execution splits a skewed join only if no upstream or downstream operator shares
    its shuffle. An aggregation on the same keys does, which leaves the hot key in a single task.
    Null-safe equality hashes differently, so the join gets its own shuffle. Spark still broadcasts
    ``lookup_df`` instead if its measured size is small enough.
    """
    if not match_nulls:
        lookup_df = lookup_df.dropna(subset=list(keys))
    aliases = {name: f"_lookup_{name}" for name in keys}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_document_facts(
    documents: DataFrame, facts: DataFrame, join_key: str, n_facts: int | None = None
) -> DataFrame:
    """Inner join full ``documents`` to narrow ``facts`` rows on a unique key.

    Spark estimates sizes from the files, where XML is compressed about 20x, and could broadcast
    gigabytes of it. A sort-merge join is therefore used unless ``n_facts`` shows that ``facts`` is
    small enough to broadcast. Pass the row count or, for wider rows, the measured size in bytes
    divided by ``BYTES_PER_FACT``.
    """
    return documents.join(
        facts.hint("broadcast" if _is_broadcastable(n_facts) else "merge"), join_key
    )


def anti_join_stored(
    df: DataFrame, stored_df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``stored_df``, which may be heavily skewed.

    If ``n_rows`` shows that ``df`` is small, its key hashes are broadcast to pre-filter
    ``stored_df``, so a small batch does not shuffle the keys of a large table.
    """
    stored_keys = stored_df.select(*keys)
    if _is_broadcastable(n_rows):
        key_hashes = F.broadcast(df.select(F.xxhash64(*keys).alias("_wanted")))
        stored_keys = stored_keys.join(
            key_hashes, F.xxhash64(*keys) == F.col("_wanted"), "semi"
        )
    return df.join(stored_keys.distinct(), list(keys), "anti")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order`` with nulls first.

    Partial aggregation means each task shuffles one row per key, however many duplicates it reads.
    """
    return _select_row_per_key(df, keys, order, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order``. See :func:`first_per_key`."""
    return _select_row_per_key(df, keys, order, F.max_by)


def estimate_group_sizes(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame:
    """Estimate ``group_rows`` per key, accurately enough to detect groups above ``threshold``.

    Sizes come from a sample of the key columns, unless ``df`` already has a ``group_rows`` column.
    Sampling misses most small groups, but the estimates still sum to roughly the total row count.
    """
    if "group_rows" not in df.columns:
        fraction = min(1.0, _EXPECTED_SAMPLE_HITS / threshold)
        sample = df.select(*keys).sample(fraction, seed=1)
        df = sample.groupBy(*keys).agg((F.count("*") / fraction).alias("group_rows"))
    return df.select(*keys, "group_rows")


def find_large_groups(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the keys and ``group_rows`` of groups estimated to exceed ``threshold``, or None.

    The sizes from :func:`estimate_group_sizes` only choose between two equivalent plans for a group
    and never affect its results. The output is materialized so all consumers see the same keys.
    """
    large_groups = estimate_group_sizes(df, keys, threshold).filter(
        F.col("group_rows") > threshold
    )
    return None if large_groups.isEmpty() else spill(large_groups)


def _is_broadcastable(n_rows: int | None) -> bool:
    return n_rows is not None and n_rows <= _MAX_BROADCAST_ROWS


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order)).alias("_picked")
    )
    return deduplicated.select(*keys, "_picked.*")
