"""Remap tournament and cash rows when their session and player ids change."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feltlake.operators.constraints import kept, get_rejected_rows
from feltlake.operators.novelty import session_key, get_stored_sessions
from feltlake.operators.play import get_named_seats
from feltlake.plans.parallel import run_in_parallel
from feltlake.plans.scratch import spill
from feltlake.plans.skew import lookup_join
from feltlake.schemas import (
    BLIND_LEVELS,
    EXTENSION_TABLES,
    PLAYERS,
    SESSIONS,
    TOURNAMENT_SESSIONS,
    Table,
)
from feltlake.sources.lake import CoreTables
from feltlake.sources.warehouse import Change, Tables, replace, upsert

# Adds a column with each row's new id, or null if there is no match.
IdMapper = Callable[[DataFrame], DataFrame]


def remap_extension_ids(
    tables: Tables, map_session_ids: IdMapper, map_player_ids: IdMapper
) -> list[Change]:
    """Build the changes that remap each loaded row to its ``new_session_id`` and ``new_player_id``.

    Unmatched rows are quarantined with their old ids, as ``no_session`` or ``no_player``. If several
    headers map to one session, the one with the lowest old session id is kept and the rest are
    quarantined as ``duplicate_key``. Blind levels are remapped or quarantined with their header.
    """

    def map_and_validate(table: Table) -> DataFrame:
        df = map_session_ids(tables.read(table))
        if "player_id" in table.columns:
            df = map_player_ids(df)
            error_case = "new_player_id IS NULL THEN 'no_player'"
        else:
            min_session_ids = df.groupBy("new_session_id").agg(
                F.min("session_id").alias("first")
            )
            df = lookup_join(df, min_session_ids, ["new_session_id"])
            error_case = "session_id > first THEN 'duplicate_key'"
        reason_sql = (
            f"CASE WHEN new_session_id IS NULL THEN 'no_session' WHEN {error_case} END"
        )
        return spill(df.withColumn("reason", F.expr(reason_sql)))

    loaded = [t for t in EXTENSION_TABLES if t is not BLIND_LEVELS and tables.has(t)]
    validated = dict(
        zip(
            loaded,
            run_in_parallel(
                tables.spark, (partial(map_and_validate, t) for t in loaded)
            ),
        )
    )
    if TOURNAMENT_SESSIONS in validated:
        header_outcomes = validated[TOURNAMENT_SESSIONS].select(
            "terms_id", "new_session_id", "reason"
        )
        validated[BLIND_LEVELS] = tables.read(BLIND_LEVELS).join(
            header_outcomes, "terms_id"
        )

    changes = []
    for table, df in validated.items():
        new_ids = {
            c: F.col(f"new_{c}")
            for c in ("session_id", "player_id")
            if c in table.columns
        }
        changes.append(replace(table, kept(df).withColumns(new_ids)))
        changes.append(upsert(table.quarantine, get_rejected_rows(df)))
    return changes


def migrate_extensions(tables: Tables, rebuilt: CoreTables) -> list[Change]:
    """Remap rows to the ``rebuilt`` tables, matching sessions by code and seats by nickname."""
    old_sessions = tables.read(SESSIONS).select("session_id", session_key())
    old_seats = get_named_seats(tables.read(PLAYERS)).drop("session_id")
    new_sessions = get_stored_sessions(rebuilt.sessions).toDF(
        "session_key", "new_session_id"
    )
    new_seats = get_named_seats(rebuilt.players).toDF(
        "new_player_id", "new_session_id", "name_key"
    )

    def map_session_ids(df: DataFrame) -> DataFrame:
        return lookup_join(
            lookup_join(df, old_sessions, ["session_id"]), new_sessions, ["session_key"]
        )

    def map_player_ids(df: DataFrame) -> DataFrame:
        return lookup_join(
            lookup_join(df, old_seats, ["player_id"]),
            new_seats,
            ["new_session_id", "name_key"],
        )

    return remap_extension_ids(tables, map_session_ids, map_player_ids)
