"""Small-file compaction to keep reads fast after many incremental loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feltlake import schemas
from feltlake.plans.parallel import union_by_name
from feltlake.sources.warehouse import Warehouse

# Tables that accumulate small files with every scheduled run or micro-batch. The lake is compacted
# by lake_dedup_compact.
_GROWING_TABLES = (
    *schemas.CORE_TABLES,
    schemas.LEDGER,
    schemas.REJECTED_ELEMENTS,
    schemas.VALIDATION_LOG,
)


def compact_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Compact incrementally loaded tables and return their part and row counts before and after.

    ``tables`` overrides the default selection. The data is unchanged, so the row counts should
    match. Old files are retained for in-flight readers; see ``Warehouse.unused_folders``.
    """
    tables_by_name = {table.name: table for table in schemas.ALL_TABLES}
    if unknown := set(tables or ()) - set(tables_by_name):
        raise ValueError(f"unknown tables: {sorted(unknown)}")
    selected_tables = (
        [tables_by_name[name] for name in dict.fromkeys(tables)]
        if tables
        else _GROWING_TABLES
    )
    warehouse = Warehouse.branch(spark, data_dir, output_dir)

    def get_table_counts(phase: str) -> list[DataFrame]:
        return [
            warehouse.read(table).selectExpr(
                f"'{table.name}' AS table_name",
                f"{len(warehouse.parts(table))} AS parts_{phase}",
                f"count(*) AS rows_{phase}",
            )
            for table in selected_tables
        ]

    counts_before = get_table_counts("before")
    warehouse.compact(filter(warehouse.has, selected_tables))
    metric_columns = ["parts_before", "parts_after", "rows_before", "rows_after"]
    report = (
        union_by_name(counts_before + get_table_counts("after"))
        .groupBy("table_name")
        .sum(*metric_columns)
    )
    return report.toDF("table_name", *metric_columns)
