"""Jobs that update the core, tournament and cash tables in a single atomic transaction."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake import schemas
from feltlake.jobs.constraints import (
    load_cash_games,
    load_tournaments,
    plan_enforcement,
)
from feltlake.jobs.identity import link_seats_to_global_players
from feltlake.jobs.shred import rebuild
from feltlake.maintenance.repair import merge_sessions, relink, resequence, set_winners
from feltlake.operators.constraints import find_key_violations
from feltlake.operators.novelty import session_key
from feltlake.operators.play import get_named_seats
from feltlake.plans.parallel import run_in_parallel, union_by_name
from feltlake.plans.scratch import scratch_scope
from feltlake.plans.skew import lookup_join
from feltlake.sources.lake import read_core
from feltlake.sources.warehouse import WarehouseTransaction, Warehouse

_LOADERS = {
    schemas.TOURNAMENT_SESSIONS: load_tournaments,
    schemas.CASH_SESSIONS: load_cash_games,
}
_CARRY_OVER_TABLES = {
    "tournament": schemas.TOURNAMENT_SESSIONS,
    "cash": schemas.CASH_SESSIONS,
    "result": schemas.TOURNAMENT_FINISHES,
    "rebuy": schemas.SESSION_REBUYS,
}
_COUNT_COLUMN_BY_TABLE = {
    schemas.TOURNAMENT_SESSIONS: "n_headers",
    schemas.CASH_SESSIONS: "n_headers",
    schemas.BLIND_LEVELS: "n_levels",
    schemas.TOURNAMENT_FINISHES: "n_finishes",
    schemas.SESSION_REBUYS: "n_rebuys",
}


def repair_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all repairs in one transaction and return row counts per session.

    Loads any missing feeds first, then merges sessions, relinks orphan actions and global players,
    enforces constraints, renumbers actions and sets winners. Each table is written once, and every
    declared key constraint is revalidated against the written data.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    with scratch_scope():
        txn = _load_missing_feeds(warehouse)
        merge_sessions(txn)
        relink(txn)
        link_seats_to_global_players(txn)
        txn.load("enforce constraints", plan_enforcement(txn))
        run_in_parallel(spark, [partial(resequence, txn), partial(set_winners, txn)])
        txn.commit("repair")
    repaired_tables = (*schemas.CORE_TABLES, *schemas.EXTENSION_TABLES)
    if violations := find_key_violations(
        {table: warehouse.read(table) for table in repaired_tables}
    ):
        raise RuntimeError(
            f"these keys do not hold after the repair: {', '.join(violations)}"
        )
    return _count_rows_per_session(warehouse)


def carry_over_extension_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the lake and report the outcome of each tournament and cash row.

    Loads any missing feeds first. A row is either ``moved`` to the rebuilt session and seat that
    match its session code and nickname, or quarantined as ``no_session``, ``no_player`` or, if it
    is a session's second header, ``duplicate_key``.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    txn = _load_missing_feeds(warehouse)
    original_keys = {
        table: txn.read(table).select(*table.key)
        for table in _CARRY_OVER_TABLES.values()
    }
    with scratch_scope():
        rebuild(txn)
        txn.commit("rebuild")

    outcomes = union_by_name(
        union_by_name([warehouse.read(table), warehouse.read(table.quarantine)])
        .join(original_keys[table], list(table.key), "semi")
        .withColumns({"entity": F.lit(entity), "source_id": F.col(*table.key)})
        for entity, table in _CARRY_OVER_TABLES.items()
    )
    core = read_core(warehouse)
    outcomes = lookup_join(
        outcomes, core.sessions.select("session_id", session_key()), ["session_id"]
    )
    return lookup_join(
        outcomes, get_named_seats(core.players).drop("session_id"), ["player_id"]
    ).selectExpr(
        "entity",
        "source_id",
        "coalesce(reason, 'moved') AS outcome",
        *(
            f"IF(reason IS NULL, {name}, NULL) AS {name}"
            for name in ("session_key", "name_key")
        ),
    )


def _load_missing_feeds(warehouse: Warehouse) -> WarehouseTransaction:
    txn = WarehouseTransaction(warehouse)
    load_tasks = [
        partial(load, txn)
        for table, load in _LOADERS.items()
        if not warehouse.has(table)
    ]
    run_in_parallel(warehouse.spark, load_tasks)
    return txn


def _count_rows_per_session(warehouse: Warehouse) -> DataFrame:
    core = read_core(warehouse)
    hand_details = [
        core.actions.selectExpr("hand_id", "1 AS action"),
        core.results.selectExpr("hand_id", "1 AS result"),
    ]
    counts_per_hand = (
        union_by_name(hand_details)
        .groupBy("hand_id")
        .agg(F.count("action").alias("n_actions"), F.count("result").alias("n_results"))
    )
    hands = core.hands.join(counts_per_hand, "hand_id", "left")
    winners = (
        core.hands.filter("winner_id IS NOT NULL")
        .groupBy("session_id", "winner_id")
        .count()
    )
    partial_counts = union_by_name(
        df.selectExpr("session_id", *count_exprs)
        for df, *count_exprs in [
            (
                core.players,
                "1 AS n_players",
                "int(global_player_id IS NOT NULL) AS n_linked",
            ),
            (hands, "1 AS n_hands", "n_actions", "n_results"),
            (winners, "count AS n_hands_won", "1 AS n_winners"),
            *(
                (warehouse.read(table), f"1 AS {name}")
                for table, name in _COUNT_COLUMN_BY_TABLE.items()
            ),
            (core.sessions,),
        ]
    )
    sum_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in partial_counts.columns[1:]
    )
    return partial_counts.groupBy("session_id").agg(*sum_exprs)
