"""Apply a table's declared types, defaults and key constraints, which Parquet does not enforce.

Key checks read only the key columns and materialize the violating values. For a mostly valid table
that set is small enough to broadcast, which avoids shuffling the full rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feltlake.functions.text import key
from feltlake.plans.parallel import run_in_parallel, union_by_name
from feltlake.plans.scratch import spill, get_input_bytes
from feltlake.plans.skew import lookup_join
from feltlake.schemas import Table

# Broadcast threshold. Larger key sets use a shuffle join, materialized to avoid recomputation.
SHORT_LIST_BYTES = 4 << 20


def enforce_constraints(
    rows: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Cast rows to the table's schema and add a rejection ``reason``, which is null for valid rows.

    The first applicable reason is reported: ``bad_type``, ``missing_key`` (a required column is
    null), foreign key reasons in declaration order, then ``duplicate_key`` (an otherwise valid row
    with a lower id has the same unique columns). ``parents`` holds the valid rows of the referenced
    tables. Null foreign keys and null unique columns pass. In valid rows, ``links`` with no
    matching parent are set to null.
    """
    validated = _cast_to_schema(rows, table)
    null_checks = (F.col(name).isNull() for name in (*table.key, *table.required))
    validated = _flag_violation(validated, reduce(or_, null_checks), "missing_key")
    validated = _check_foreign_keys(validated, table, parents)
    for column, parent in table.links.items():
        validated = _nullify_dangling_reference(
            validated, column, parents[parent].select(*parent.key).toDF(column)
        )
    return _check_unique(validated, table) if table.unique else validated


def kept(validated: DataFrame) -> DataFrame:
    """Return the rows that satisfy all constraints."""
    return validated.filter("reason IS NULL").drop("reason")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that violate a constraint, with all columns and their ``reason``."""
    return validated.filter("reason IS NOT NULL")


def dangling_ids(rows: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Materialize the distinct non-null values of ``column`` that have no match in ``parent``."""
    return spill(rows.select(column).dropna().distinct().join(parent, column, "anti"))


def find_key_violations(tables: Mapping[Table, DataFrame]) -> list[str]:
    """Return the violated key constraints, formatted as ``table.columns``."""
    violations = {}
    for table, df in tables.items():
        for columns in filter(None, (table.key, table.unique)):
            key_values = df.select(
                *(_comparison_key(table, name).alias(name) for name in columns)
            ).dropna()
            violations[table.name, *columns] = (
                key_values.groupBy(*columns).count().filter("count > 1")
            )
        references = {
            fk.column: tables[fk.parent].select(fk.column) for fk in table.foreign_keys
        }
        for column, parent in table.links.items():
            references[column] = tables[parent].select(*parent.key).toDF(column)
        for column, parent_ids in references.items():
            ids = df.select(column).dropna().distinct()
            violations[table.name, column, "parent"] = ids.join(
                parent_ids, column, "anti"
            )
    violated_keys = union_by_name(
        df.select(F.lit(".".join(path)).alias("key")) for path, df in violations.items()
    )
    return sorted(row.key for row in violated_keys.distinct().collect())


def _comparison_key(table: Table, column: str) -> Column:
    return key(column) if table.columns[column] == "string" else F.col(column)


def _nullify_dangling_reference(
    df: DataFrame, column: str, parent_ids: DataFrame
) -> DataFrame:
    flags = dangling_ids(df, column, parent_ids).withColumn("_dangles", F.lit(True))
    value = F.expr(f"IF(_dangles AND reason IS NULL, NULL, {column})")
    return lookup_join(df, flags, [column]).withColumn(column, value).drop("_dangles")


def _cast_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    source_types = dict(rows.dtypes)
    select_exprs, cast_failures = [], ["false"]
    for name, dtype in table.columns.items():
        value = name if name in source_types else "NULL"
        if source_types.get(name) != dtype:
            cast_failures.append(
                f"({value} IS NOT NULL AND try_cast({value} AS {dtype}) IS NULL)"
            )
            value = f"try_cast({value} AS {dtype})"
        if name in table.defaults:
            value = f"coalesce({value}, {table.defaults[name]})"
        select_exprs.append(f"{value} AS {name}")
    return rows.selectExpr(
        *select_exprs, f"IF({' OR '.join(cast_failures)}, 'bad_type', NULL) AS reason"
    )


def _flag_violation(df: DataFrame, is_violation: Column, reason: str) -> DataFrame:
    return df.withColumn("reason", F.coalesce("reason", F.when(is_violation, reason)))


def _check_foreign_keys(
    df: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    tasks = [
        partial(dangling_ids, df, foreign_key.column, parents[foreign_key.parent])
        for foreign_key in table.foreign_keys
    ]
    dangling_id_dfs = run_in_parallel(df.sparkSession, tasks)
    can_broadcast = all(
        get_input_bytes(ids) <= SHORT_LIST_BYTES for ids in dangling_id_dfs
    )
    for foreign_key, ids in zip(table.foreign_keys, dangling_id_dfs):
        flags = ids.withColumn("_dangles", F.lit(True))
        joined = lookup_join(
            df, F.broadcast(flags) if can_broadcast else flags, [foreign_key.column]
        )
        df = _flag_violation(joined, F.col("_dangles"), foreign_key.reason).drop(
            "_dangles"
        )
    return df if can_broadcast else spill(df)


def _check_unique(df: DataFrame, table: Table) -> DataFrame:
    unique_cols = {
        f"_unique_{name}": _comparison_key(table, name) for name in table.unique
    }
    row_id = F.struct(*table.key)
    keyed = df.withColumns(unique_cols)
    duplicate_keys = spill(
        kept(keyed)
        .groupBy(*unique_cols)
        .agg(F.min(row_id).alias("_first"), F.count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    joined = lookup_join(keyed, duplicate_keys, list(unique_cols))
    return _flag_violation(joined, row_id != F.col("_first"), "duplicate_key").select(
        *df.columns
    )
