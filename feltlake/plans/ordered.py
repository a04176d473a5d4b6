"""Running totals, maxima and row numbers over groups of any size.

A window function processes each group in a single task, so it is applied directly only to groups
that fit in one. Larger groups are range-partitioned into slices. Each slice is scanned
independently, then merged with the aggregates of the preceding slices.

A task buffers all its rows once per sort order, so the partition count scales with the row count.
Spark coalesces excess shuffle partitions, but does not split them when there are too few.

Sort orders are ascending with nulls first, and must be unique within a group.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feltlake.plans.scratch import checkpoint, spill
from feltlake.plans.skew import estimate_group_sizes, find_large_groups, lookup_join

MAX_GROUP_ROWS = "spark.feltlake.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = "250000"
ROWS_PER_TASK = "spark.feltlake.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = "250000"

# Window frames that a measure can aggregate over.
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

SortOrder = Sequence[Column | str]
ScanFn = Callable[..., DataFrame]


class WindowAggregate(NamedTuple):
    """A window aggregate that can be computed per slice and then merged."""

    value: Column | str
    frame: tuple[int, int]
    aggregate: Callable[[Column | str], Column]
    merge: Callable[..., Column]


def total(
    value: Column | str, frame: tuple[int, int] = CUMULATIVE_FRAME
) -> WindowAggregate:
    """Sum ``value`` over the frame, or return 0 if it has no non-null values."""
    return WindowAggregate(value, frame, F.sum, _sum_columns)


def count(
    condition: Column | None = None, frame: tuple[int, int] = CUMULATIVE_FRAME
) -> WindowAggregate:
    """Count the frame's rows, or those matching ``condition``. The defaults give the row number."""
    return total(F.lit(1) if condition is None else condition.cast("int"), frame)


def max_aggregate(
    value: Column | str, frame: tuple[int, int] = CUMULATIVE_FRAME
) -> WindowAggregate:
    """Take the maximum ``value`` over the frame, or null if there is none."""
    return WindowAggregate(value, frame, F.max, _greatest)


def lag_aggregate(order: Sequence[str], *columns: str) -> WindowAggregate:
    """Get the previous row's ``order`` and ``columns`` as a struct, or null for the first row."""
    return max_aggregate(F.struct(*order, *columns), PRECEDING_FRAME)


def add_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **measures: WindowAggregate
) -> DataFrame:
    """Add one column per measure, over a window partitioned by ``keys`` and sorted by ``order``."""
    return scan_groups(rows, keys, lambda df, scan: scan(df, keys, order, **measures))


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, ScanFn], DataFrame],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run several window scans with a single shuffle and a single group size check.

    ``transform(df, scan)`` receives complete groups and a function with the signature of
    :func:`add_running_aggregates`, to be called with ``keys`` or a finer grouping. The size check
    reads the key columns of ``rows`` an extra time. If that is expensive, checkpoint ``rows`` or
    pass a cheaper ``probe`` with at least as many rows per key.
    """
    max_group_rows = int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS, _DEFAULT_MAX_GROUP_ROWS)
    )
    group_sizes = estimate_group_sizes(
        rows if probe is None else probe, keys, max_group_rows
    )
    size = F.col("group_rows")
    n_rows, n_skewed_rows = (
        group_sizes.agg(F.sum(size), F.sum(F.when(size > max_group_rows, size)))
        .fillna(0)
        .first()
    )
    large_groups = (
        find_large_groups(group_sizes, keys, max_group_rows) if n_skewed_rows else None
    )
    if large_groups is None:
        return transform(_repartition_by_keys(rows, keys, n_rows), _scan_single_window)
    unskewed_df = lookup_join(rows, large_groups, keys, "anti", match_nulls=True)
    skewed_df = lookup_join(rows, large_groups, keys, "semi", match_nulls=True)
    unskewed_result = transform(
        _repartition_by_keys(unskewed_df, keys, n_rows - n_skewed_rows),
        _scan_single_window,
    )
    return unskewed_result.unionByName(
        transform(skewed_df, partial(_scan_sliced, n_skewed_rows))
    )


def rank_descending(
    rows: DataFrame,
    scan: ScanFn,
    keys: Sequence[str],
    value_col: str,
    tiebreak_col: str,
    output_col: str,
) -> DataFrame:
    """Add each row's descending rank within its group as ``output_col``.

    The rank is one plus the number of larger values in ``value_col``, or null for a null value.
    """
    negated = -F.col(value_col)
    order = [negated, tiebreak_col]
    row_number = count(negated.isNotNull())
    previous_value = max_aggregate(negated, PRECEDING_FRAME)
    numbered = scan(rows, keys, order, _place=row_number, _above=previous_value)
    tie_start = F.when(~negated.eqNullSafe(F.col("_above")), F.col("_place"))
    return scan(numbered, keys, order, **{output_col: max_aggregate(tie_start)}).drop(
        "_place", "_above"
    )


def add_prefix_sums(
    rows: DataFrame, order: SortOrder, **values: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum for each of ``values``, and also return their grand totals.

    Values must be non-negative. The rows are checkpointed so every consumer sees the same offsets.
    """
    window = Window.partitionBy("_slice").orderBy(*order).rowsBetween(*CUMULATIVE_FRAME)
    local_sums = {
        f"_end_{name}": _sum_columns(F.sum(value).over(window))
        for name, value in values.items()
    }
    sliced = checkpoint(_slice(rows, order).withColumns(local_sums))
    # Collects only one row per shuffle partition, regardless of data size.
    slice_totals = sliced.groupBy("_slice").agg(*map(F.max, local_sums)).collect()
    n_slices = max((row[0] + 1 for row in slice_totals), default=0)

    columns, totals = {}, {}
    for col_index, (name, value) in enumerate(values.items(), 1):
        total_by_slice = {row[0]: row[col_index] for row in slice_totals}
        offsets = list(
            accumulate((total_by_slice.get(i, 0) for i in range(n_slices)), initial=0)
        )
        # Encode the offsets as JSON so the plan has a single literal instead of one per slice.
        offset = F.get(
            F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_slice"
        )
        columns[name], totals[name] = (
            offset + F.col(f"_end_{name}") - _sum_columns(value),
            offsets[-1],
        )
    return sliced.withColumns(columns).drop("_slice", *local_sums), totals


def _scan_single_window(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **measures: WindowAggregate
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            name: m.merge(m.aggregate(m.value).over(window.rowsBetween(*m.frame)))
            for name, m in measures.items()
        }
    )


def _scan_sliced(
    n_rows: float,
    /,
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    **measures: WindowAggregate,
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    local_aggregates = {
        f"_local_{name}": m.aggregate(m.value).over(slice_window.rowsBetween(*m.frame))
        for name, m in measures.items()
        if m.frame != UNBOUNDED_FRAME
    }
    sliced = checkpoint(
        _slice(rows, [*keys, *order], n_rows).withColumns(local_aggregates)
    )

    def compute_carry(m: WindowAggregate) -> Column:
        """Aggregate the group's preceding slices, or all its slices for an unbounded frame."""
        carry_frame = UNBOUNDED_FRAME if m.frame == UNBOUNDED_FRAME else PRECEDING_FRAME
        carry_window = (
            Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*carry_frame)
        )
        return m.aggregate(m.aggregate(m.value)).over(carry_window)

    def merge_partials(name: str, m: WindowAggregate) -> Column:
        parts = (
            [f"_carry_{name}"]
            if m.frame == UNBOUNDED_FRAME
            else [f"_carry_{name}", f"_local_{name}"]
        )
        return m.merge(*map(F.col, parts))

    carry_cols = [
        compute_carry(m).alias(f"_carry_{name}") for name, m in measures.items()
    ]
    return (
        lookup_join(
            sliced,
            spill(sliced.groupBy(*slice_keys).agg(*carry_cols)),
            slice_keys,
            match_nulls=True,
        )
        .withColumns({name: merge_partials(name, m) for name, m in measures.items()})
        .select(*rows.columns, *measures)
    )


def _repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], n_rows: float
) -> DataFrame:
    n_partitions = _estimate_num_partitions(rows.sparkSession, n_rows)
    return (
        rows.repartition(n_partitions, *keys)
        if n_partitions
        else rows.repartition(*keys)
    )


def _slice(rows: DataFrame, order: SortOrder, n_rows: float = 0) -> DataFrame:
    """Range-partition ``rows`` by ``order`` and add the partition id as ``_slice``.

    Every job samples its own range bounds, so checkpoint the result before reusing it.
    """
    n_partitions = _estimate_num_partitions(rows.sparkSession, n_rows)
    sliced = (
        rows.repartitionByRange(n_partitions, *order)
        if n_partitions
        else rows.repartitionByRange(*order)
    )
    sliced = sliced.withColumn("_slice", F.spark_partition_id())
    # A window over the slices shuffles again, and would otherwise put many slices in one task.
    return sliced.repartitionById(n_partitions, "_slice") if n_partitions else sliced


def _estimate_num_partitions(spark: SparkSession, n_rows: float) -> int | None:
    """Return a partition count for ``n_rows``, at least one per core; None if one task suffices."""
    n_partitions = math.ceil(
        n_rows / int(spark.conf.get(ROWS_PER_TASK, _DEFAULT_ROWS_PER_TASK))
    )
    return (
        max(n_partitions, spark.sparkContext.defaultParallelism)
        if n_partitions > 1
        else None
    )


def _sum_columns(*parts: Column) -> Column:
    first, *rest = (F.coalesce(part, F.lit(0).cast("tinyint")) for part in parts)
    return sum(rest, first)


def _greatest(*parts: Column) -> Column:
    return F.greatest(*parts) if len(parts) > 1 else parts[0]
