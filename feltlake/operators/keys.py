"""Generate surrogate keys without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feltlake.plans.ordered import add_prefix_sums
from feltlake.plans.parallel import union_by_name

# Generated ids never reach this value, so outliers at or above it cannot collide and are ignored.
_UNREACHABLE_ID = 1 << 62


def assign_keys(
    rows: DataFrame, order: Sequence[Column | str], id_column: str, start: int = 1
) -> DataFrame:
    """Assign consecutive ids from ``start``. The ids are deterministic for a given input."""
    numbered, _ = add_prefix_sums(rows, order, **{id_column: F.lit(1)})
    return numbered.withColumn(id_column, F.col(id_column) + start)


def next_id(rows: DataFrame, id_column: str) -> int:
    """Return the maximum id plus one, or 1 for an empty table."""
    max_id = rows.agg(F.max(id_column)).first()[0]
    return 1 if max_id is None else max_id + 1


def first_unused_ids(
    tables: Sequence[DataFrame], id_columns: Sequence[str]
) -> Mapping[str, int]:
    """Return the next available id for each id column, above its maximum across all tables.

    Foreign keys are included so that a new parent never reuses an id that orphaned rows reference.
    """
    used_ids = union_by_name(
        table.select(*(name for name in id_columns if name in table.columns))
        for table in tables
    )
    max_ids = used_ids.selectExpr(
        *(
            f"max({name}) FILTER (WHERE {name} < {_UNREACHABLE_ID}) AS {name}"
            for name in id_columns
        )
    ).first()
    return {name: max(max_ids[name] or 0, 0) + 1 for name in id_columns}
