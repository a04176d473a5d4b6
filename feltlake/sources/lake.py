"""Readers that give jobs access to a warehouse's lake and core tables."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feltlake import schemas
from feltlake.plans.scratch import spill
from feltlake.sources.warehouse import Part, Tables, Warehouse

# Label for shred loads, and the ``notes`` key that holds metadata about the latest one:
# its ``version``, the ``next_ids``, and whether it ``drained`` the backlog.
SHRED_LABEL = "shred"


class CoreTables(NamedTuple):
    """The six core tables."""

    sessions: DataFrame
    players: DataFrame
    hands: DataFrame
    actions: DataFrame
    results: DataFrame
    global_players: DataFrame


# Maps each CoreTables field to its table definition.
CORE_FIELDS = {
    "sessions": schemas.SESSIONS,
    "players": schemas.PLAYERS,
    "hands": schemas.HANDS,
    "actions": schemas.ACTIONS,
    "results": schemas.RESULTS,
    "global_players": schemas.GLOBAL_PLAYERS,
}


def read_core(warehouse: Tables) -> CoreTables:
    """Read the current snapshot of the core tables."""
    return CoreTables(
        **{field: warehouse.read(table) for field, table in CORE_FIELDS.items()}
    )


def read_core_parts(warehouse: Warehouse, parts: list[Part]) -> CoreTables:
    """Read the core table rows stored in the given parts."""
    return CoreTables(
        **{field: warehouse.read_parts(t, parts) for field, t in CORE_FIELDS.items()}
    )


def read_lake(warehouse: Warehouse) -> DataFrame:
    """Read the staged documents with the latest ``processed`` flag from the ledger."""
    return apply_ledger(warehouse.read(schemas.LAKE), warehouse)


def apply_ledger(lake_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Override ``processed`` from the ledger in any DataFrame with that column and ``doc_id``."""
    if not warehouse.has(schemas.LEDGER):
        return lake_df
    ledger_df = warehouse.read(schemas.LEDGER).selectExpr(
        "doc_id", "processed AS marked"
    )
    return (
        lake_df.join(ledger_df, "doc_id", "left")
        .withColumn("processed", F.coalesce("marked", "processed"))
        .drop("marked")
    )


def read_documents(warehouse: Warehouse, ids_df: DataFrame) -> DataFrame:
    """Read the lake rows with the given ``doc_id`` values.

    IDs increase over time, so filtering on the requested ID range enables file skipping.
    """
    ids_df = spill(ids_df.select("doc_id"))
    min_id, max_id = ids_df.agg(F.min("doc_id"), F.max("doc_id")).first()
    in_range_df = warehouse.read(schemas.LAKE).filter(
        F.col("doc_id").between(min_id, max_id)
    )
    return in_range_df.join(ids_df, "doc_id", "semi").drop("processed")


def read_pending(warehouse: Warehouse) -> DataFrame:
    """Read the documents pending shredding without scanning the XML of processed ones.

    If the last shred drained the backlog and only uploads followed, just those uploads are read.
    """
    last_shred = warehouse.notes.get(SHRED_LABEL)
    if last_shred and last_shred["drained"]:
        new_parts = warehouse.parts_after(
            last_shred["version"], [schemas.LAKE, schemas.LEDGER]
        )
        if all(
            (part.table, part.mode) == (schemas.LAKE.name, "append")
            for part in new_parts
        ):
            uploads_df = warehouse.read_parts(schemas.LAKE, new_parts)
            return uploads_df.filter("NOT processed").drop("processed")
    pending_df = read_lake(warehouse).filter("NOT processed").drop("processed")
    return (
        read_documents(warehouse, pending_df)
        if warehouse.has(schemas.LEDGER)
        else pending_df
    )


def register_views(
    warehouse: Warehouse, extra_tables: Iterable[schemas.Table] = ()
) -> None:
    """Register each table as a temporary view of the same name, for use in ``spark.sql``.

    Tables in ``schemas.ALL_TABLES`` are always registered. Their quarantine tables and
    ``extra_tables`` are registered only if they exist in the warehouse.
    """
    optional_tables = [
        *(table.quarantine for table in schemas.ALL_TABLES),
        *extra_tables,
    ]
    for table in dict.fromkeys(
        [*schemas.ALL_TABLES, *filter(warehouse.has, optional_tables)]
    ):
        df = read_lake(warehouse) if table is schemas.LAKE else warehouse.read(table)
        df.createOrReplaceTempView(table.name)
