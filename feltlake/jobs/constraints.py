"""Jobs that enforce declared constraints on the core tables and the tournament and cash feeds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake import schemas
from feltlake.operators import constraints
from feltlake.operators.constraints import kept, get_rejected_rows
from feltlake.operators.feeds import filter_terms_by_kind
from feltlake.plans.parallel import run_in_parallel, union_by_name
from feltlake.plans.scratch import checkpoint, scratch_scope
from feltlake.schemas import Table
from feltlake.sources.warehouse import Change, Tables, Warehouse, replace, upsert


def apply_table_constraints(
    warehouse: Tables, candidates: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Apply each table's constraints to its candidate rows, processing parent tables first.

    For a parent table in ``candidates``, only its valid rows are used, so rejections cascade. Any
    other parent table is read from the warehouse.
    """
    validated: dict[Table, DataFrame] = {}

    def get_parent_tables(table: Table) -> list[Table]:
        return [*(fk.parent for fk in table.foreign_keys), *table.links.values()]

    def validate_table(table: Table) -> DataFrame:
        parent_dfs = {
            parent: (
                kept(validated[parent])
                if parent in validated
                else warehouse.read(parent)
            )
            for parent in get_parent_tables(table)
        }
        return constraints.enforce_constraints(candidates[table], table, parent_dfs)

    while pending := [table for table in candidates if table not in validated]:
        ready = [
            table
            for table in pending
            if not set(get_parent_tables(table)) & set(pending)
        ]
        validated.update(
            zip(
                ready,
                run_in_parallel(
                    warehouse.spark, (partial(validate_table, t) for t in ready)
                ),
            )
        )
    return validated


def enforce_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and list the core rows that violate a unique or foreign key constraint.

    Among rows with a duplicate code or nickname, the oldest is kept. Rejections cascade to child
    rows, including tournament and cash rows, and a hand's reference to a rejected winner is set to
    null. The remaining rows could be loaded into a database that enforces these constraints.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    with scratch_scope():
        written_parts = warehouse.load(
            "enforce constraints", plan_enforcement(warehouse)
        )
    return union_by_name(
        warehouse.read_parts(table.quarantine, written_parts).selectExpr(
            f"'{table.name}' AS table_name", f"{table.key[0]} AS row_id", "reason"
        )
        for table in schemas.CORE_TABLES
    )


def plan_enforcement(tables: Tables) -> list[Change]:
    """Build the changes that :func:`enforce_constraints` applies."""
    tables_to_check = [
        *schemas.CORE_TABLES,
        *filter(tables.has, schemas.EXTENSION_TABLES),
    ]
    validated = apply_table_constraints(
        tables, {table: tables.read(table) for table in tables_to_check}
    )
    return [
        *(replace(table, kept(df)) for table, df in validated.items()),
        *(
            upsert(table.quarantine, get_rejected_rows(df))
            for table, df in validated.items()
        ),
    ]


def load_tournament_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load tournament headers, blind levels and finishes from the feeds; return each row's outcome.

    Feed rows are deduplicated. A header must reference a known session that has no header yet.
    Levels and finishes require a loaded header, and finishes also require a known player. All other
    rows are quarantined.
    """
    return load_tournaments(Warehouse.branch(spark, data_dir, output_dir))


def load_tournaments(warehouse: Tables) -> DataFrame:
    """Load the tournament feeds into ``warehouse``; see :func:`load_tournament_tables`."""
    terms = warehouse.read(schemas.TERMS_FEED)
    feeds = {
        schemas.TOURNAMENT_SESSIONS: filter_terms_by_kind(terms, "tournament"),
        schemas.TOURNAMENT_FINISHES: warehouse.read(schemas.FINISHES_FEED),
    }
    headers, finishes = _build_candidate_rows(warehouse, feeds)
    levels = headers.select(
        "terms_id", "session_id", F.posexplode("blind_levels")
    ).selectExpr("terms_id", "pos + 1 AS position", "session_id", "col.*")
    return _load_feed(
        warehouse,
        "load tournaments",
        header=(schemas.TOURNAMENT_SESSIONS, headers),
        level=(schemas.BLIND_LEVELS, levels),
        result=(schemas.TOURNAMENT_FINISHES, finishes),
    )


def load_cash_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load cash-game headers and rebuys from the feeds, and return each row's outcome.

    Feed rows are deduplicated. A header must reference a known session that has no header yet. A
    rebuy requires a loaded header and a known player. All other rows are quarantined.
    """
    return load_cash_games(Warehouse.branch(spark, data_dir, output_dir))


def load_cash_games(warehouse: Tables) -> DataFrame:
    """Load the cash-game feeds into ``warehouse``; see :func:`load_cash_tables`."""
    terms = warehouse.read(schemas.TERMS_FEED)
    feeds = {
        schemas.CASH_SESSIONS: filter_terms_by_kind(terms, "cash"),
        schemas.SESSION_REBUYS: warehouse.read(schemas.REBUYS_FEED),
    }
    headers, rebuys = _build_candidate_rows(warehouse, feeds)
    return _load_feed(
        warehouse,
        "load cash games",
        header=(schemas.CASH_SESSIONS, headers),
        rebuy=(schemas.SESSION_REBUYS, rebuys),
    ).drop("position")


def _build_candidate_rows(
    warehouse: Tables, feeds: Mapping[Table, DataFrame]
) -> list[DataFrame]:
    """Deduplicate each feed. Loaded rows keep their stored IDs, which a repair may have changed."""

    def build_candidates(table: Table) -> DataFrame:
        df = feeds[table].distinct()
        if warehouse.has(table):
            id_cols = [
                name for name in ("session_id", "player_id") if name in table.columns
            ]
            stored_ids = warehouse.read(table).select(
                *table.key, F.struct(*id_cols).alias("stored")
            )
            resolved_ids = {
                name: F.coalesce(f"stored.{name}", name) for name in id_cols
            }
            df = (
                df.join(stored_ids, list(table.key), "left")
                .withColumns(resolved_ids)
                .drop("stored")
            )
        return checkpoint(df)

    return run_in_parallel(
        warehouse.spark, (partial(build_candidates, table) for table in feeds)
    )


def _load_feed(
    warehouse: Tables, label: str, **entities: tuple[Table, DataFrame]
) -> DataFrame:
    """Validate and reload the full feed, so previously rejected rows load once their parent exists."""
    validated = apply_table_constraints(warehouse, dict(entities.values()))
    changes = [replace(table, kept(df)) for table, df in validated.items()]
    changes += [
        replace(table.quarantine, get_rejected_rows(df))
        for table, df in validated.items()
    ]
    warehouse.load(label, changes)
    return union_by_name(
        validated[table].selectExpr(
            f"'{entity}' AS entity",
            f"{table.key[0]} AS source_id",
            f"{'position' if 'position' in table.columns else 0} AS position",
            "session_id",
            "coalesce(reason, 'loaded') AS outcome",
        )
        for entity, (table, _) in entities.items()
    )
