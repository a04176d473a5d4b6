"""Repairs and backfills of the core tables.

Each job computes a change set from only the columns it needs, materializes it, applies it to the
full table in one join, and returns it. All jobs are idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.functions.session_xml import Projection
from feltlake.functions.text import key
from feltlake.operators.constraints import dangling_ids, kept, get_rejected_rows
from feltlake.operators.documents import loadable_documents
from feltlake.operators.elements import shred_session_details
from feltlake.operators.extensions import remap_extension_ids
from feltlake.operators.novelty import session_key
from feltlake.operators.play import PLAY_ORDER, get_named_seats
from feltlake.plans.ordered import ScanFn, count, scan_groups
from feltlake.plans.parallel import run_in_parallel, union_by_name
from feltlake.plans.scratch import checkpoint, spill
from feltlake.plans.skew import first_per_key, lookup_join
from feltlake.schemas import (
    ACTIONS,
    HANDS,
    LAKE,
    PLAYERS,
    RESULTS,
    SESSION_DETAILS,
    SESSIONS,
)
from feltlake.sources.lake import read_core
from feltlake.sources.warehouse import Tables, Warehouse, replace, upsert


def backfill_session_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill null detail columns from each session's oldest document; return the updated rows.

    Intended for sessions loaded before those columns were added. Non-null values are preserved.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    sessions = warehouse.read(SESSIONS)
    documents = loadable_documents(
        warehouse.read(LAKE), Projection(tuple(SESSION_DETAILS))
    )
    details = shred_session_details(documents).select(
        "session_key", "doc_id", F.struct(*SESSION_DETAILS).alias("source")
    )
    sources = first_per_key(details, ["session_key"], ["doc_id"])
    n_filled_sql = " + ".join(
        f"int({name} IS NULL AND source.{name} IS NOT NULL)" for name in SESSION_DETAILS
    )
    fill_exprs = {name: F.coalesce(name, f"source.{name}") for name in SESSION_DETAILS}
    backfilled = spill(
        lookup_join(
            sessions.select("*", session_key()), sources, ["session_key"], "inner"
        )
        .withColumn("n_filled", F.expr(n_filled_sql))
        .filter("n_filled > 0")
        .withColumns(fill_exprs)
        .select("session_id", "doc_id", "n_filled", *SESSION_DETAILS)
    )
    patches = backfilled.select(
        "session_id", F.struct(*SESSION_DETAILS).alias("source")
    )
    patched = sessions.join(patches, "session_id", "left").withColumns(fill_exprs)
    warehouse.load("backfill session details", [replace(SESSIONS, patched)])
    return backfilled


def backfill_hand_winners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set ``winner_id`` on hands won by exactly one player from the hand's session.

    Returns every hand with its winner count. ``winner_id`` is null for split pots.
    """
    return set_winners(Warehouse.branch(spark, data_dir, output_dir))


def set_winners(warehouse: Tables) -> DataFrame:
    """Run the :func:`backfill_hand_winners` job on an open warehouse."""
    wins = warehouse.read(RESULTS).filter("is_winner")
    winners = (
        lookup_join(wins, warehouse.read(PLAYERS), ["player_id"], "inner")
        .groupBy("hand_id", "session_id")
        .agg(
            F.count_distinct("player_id").alias("n"), F.min("player_id").alias("winner")
        )
    )
    hands = checkpoint(
        warehouse.read(HANDS)
        .join(winners, ["hand_id", "session_id"], "left")
        .withColumn("winner_id", F.expr("IF(n = 1, winner, NULL)"))
    )
    warehouse.load("backfill hand winners", [replace(HANDS, hands)])
    return hands.selectExpr("hand_id", "winner_id", "int(coalesce(n, 0)) AS n_winners")


def relink_orphan_actions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Relink actions that reference an unknown player by matching on session and nickname.

    Unmatched actions are quarantined as ``unknown_hand``, ``no_name`` or ``not_seated``.
    """
    return relink(Warehouse.branch(spark, data_dir, output_dir))


def relink(warehouse: Tables) -> DataFrame:
    """Run the :func:`relink_orphan_actions` job on an open warehouse."""
    actions = warehouse.read(ACTIONS)
    players = warehouse.read(PLAYERS)
    seat_key = ["session_id", "name_key"]
    seats = (
        get_named_seats(players)
        .groupBy(seat_key)
        .agg(F.min("player_id").alias("new_player_id"))
    )
    unknown_ids = dangling_ids(actions, "player_id", players)
    orphans = (
        actions.join(unknown_ids, "player_id", "semi")
        .join(warehouse.read(HANDS).select("hand_id", "session_id"), "hand_id", "left")
        .withColumn("name_key", key("player_name"))
    )
    classified_orphans = spill(
        lookup_join(orphans, seats, seat_key).selectExpr(
            *ACTIONS.columns,
            "new_player_id",
            """CASE WHEN session_id IS NULL THEN 'unknown_hand'
                    WHEN name_key IS NULL THEN 'no_name'
                    WHEN new_player_id IS NULL THEN 'not_seated' END AS reason""",
        )
    )
    relinked = kept(classified_orphans).withColumn("player_id", F.col("new_player_id"))
    repaired = union_by_name([actions.join(unknown_ids, "player_id", "anti"), relinked])
    changes = [
        replace(ACTIONS, repaired),
        upsert(ACTIONS.quarantine, get_rejected_rows(classified_orphans)),
    ]
    warehouse.load("relink actions", changes)
    return classified_orphans.selectExpr(
        "action_id",
        "hand_id",
        "player_id AS old_player_id",
        "new_player_id",
        "coalesce(reason, 'relinked') AS outcome",
    )


def resequence_actions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate actions, renumber them consecutively from 1 per hand, and return the changes.

    Duplicates match on hand, order, player, street, type and amount; the oldest is kept. Actions
    with a null order are never deduplicated, because identical rows may be distinct actions.
    """
    return resequence(Warehouse.branch(spark, data_dir, output_dir))


def resequence(warehouse: Tables) -> DataFrame:
    """Run the :func:`resequence_actions` job on an open warehouse."""
    actions = warehouse.read(ACTIONS)
    dedup_key = [
        "hand_id",
        "action_order",
        "player_id",
        "street",
        "action_type",
        "amount",
    ]

    def renumber(hand_actions: DataFrame, scan: ScanFn) -> DataFrame:
        ranked = scan(hand_actions, dedup_key, ["action_id"], copy=count())
        flagged = ranked.withColumn(
            "dropped", F.expr("copy > 1 AND action_order IS NOT NULL")
        )
        return scan(flagged, ["hand_id"], PLAY_ORDER, place=count(~F.col("dropped")))

    changes = spill(
        scan_groups(actions.select("action_id", *dedup_key), ["hand_id"], renumber)
        .selectExpr(
            "action_id",
            "hand_id",
            "action_order AS old_order",
            "IF(dropped, NULL, int(place)) AS new_order",
            "dropped",
        )
        .filter("old_order IS DISTINCT FROM new_order")
    )
    renumbered = (
        actions.join(
            changes.select("action_id", "new_order", "dropped"), "action_id", "left"
        )
        .filter("dropped IS NOT TRUE")
        .withColumn("action_order", F.coalesce("new_order", "action_order"))
    )
    warehouse.load("resequence actions", [replace(ACTIONS, renumbered)])
    return changes


def merge_duplicate_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge sessions that share a code, including their players and hands, into the oldest one.

    Returns the old-to-new id mapping for every session, player and hand involved. Actions and
    results are kept or dropped with their hand, and their player ids are remapped. Tournament and
    cash rows are remapped to the surviving session and player; if several headers have the same
    type, the oldest session's is kept.
    """
    return merge_sessions(Warehouse.branch(spark, data_dir, output_dir))


def merge_sessions(warehouse: Tables) -> DataFrame:
    """Run the :func:`merge_duplicate_sessions` job on an open warehouse."""
    core = read_core(warehouse)
    session_keys = core.sessions.select("session_id", session_key())
    duplicate_keys = (
        session_keys.groupBy("session_key")
        .agg(F.min("session_id").alias("survivor"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    session_mapping = spill(
        lookup_join(session_keys, duplicate_keys, ["session_key"], "inner").select(
            "session_id", "survivor"
        )
    )
    player_mapping, hand_mapping = run_in_parallel(
        warehouse.spark,
        [
            partial(
                _build_survivor_mapping,
                core.players,
                "player_id",
                key("player_name"),
                session_mapping,
            ),
            partial(
                _build_survivor_mapping,
                core.hands,
                "hand_id",
                F.col("hand_number"),
                session_mapping,
            ),
        ],
    )

    def filter_and_remap_entries(rows: DataFrame) -> DataFrame:
        retained = rows.join(
            hand_mapping.filter("hand_id != new_id"), "hand_id", "anti"
        )
        return _remap_player_ids(retained, "player_id", player_mapping)

    def add_new_session_id(rows: DataFrame) -> DataFrame:
        new_id = F.coalesce("survivor", "session_id")
        return lookup_join(rows, session_mapping, ["session_id"]).withColumn(
            "new_session_id", new_id
        )

    def add_new_player_id(rows: DataFrame) -> DataFrame:
        joined = lookup_join(rows, player_mapping.drop("survivor"), ["player_id"])
        return joined.withColumn("new_player_id", F.coalesce("new_id", "player_id"))

    duplicate_sessions = session_mapping.filter("session_id != survivor")
    warehouse.load(
        "merge sessions",
        [
            replace(
                SESSIONS, core.sessions.join(duplicate_sessions, "session_id", "anti")
            ),
            replace(
                PLAYERS,
                _reassign_to_survivors(core.players, "player_id", player_mapping),
            ),
            replace(
                HANDS,
                _remap_player_ids(
                    _reassign_to_survivors(core.hands, "hand_id", hand_mapping),
                    "winner_id",
                    player_mapping,
                ),
            ),
            replace(ACTIONS, filter_and_remap_entries(core.actions)),
            replace(RESULTS, filter_and_remap_entries(core.results)),
            *remap_extension_ids(warehouse, add_new_session_id, add_new_player_id),
        ],
    )
    mappings = [
        session_mapping.selectExpr("'session'", "session_id", "survivor", "survivor"),
        player_mapping.selectExpr("'player'", "player_id", "new_id", "survivor"),
        hand_mapping.selectExpr("'hand'", "hand_id", "new_id", "survivor"),
    ]
    return union_by_name(
        rows.toDF("entity", "old_id", "new_id", "session_id") for rows in mappings
    )


def _build_survivor_mapping(
    rows: DataFrame, id_column: str, same: Column, merged: DataFrame
) -> DataFrame:
    """Map each row of a merged session to its ``survivor`` session and canonical ``new_id``.

    ``new_id`` is the lowest id among the merged session's rows that share the natural key ``same``.
    Rows with a null natural key keep their own id.
    """
    affected = rows.join(merged, "session_id").select(
        id_column, "survivor", same.alias("same")
    )
    min_ids = affected.groupBy("survivor", "same").agg(F.min(id_column).alias("lowest"))
    return spill(
        lookup_join(affected, min_ids, ["survivor", "same"]).select(
            id_column, "survivor", F.coalesce("lowest", id_column).alias("new_id")
        )
    )


def _reassign_to_survivors(
    rows: DataFrame, id_column: str, survivor_mapping: DataFrame
) -> DataFrame:
    return (
        rows.join(survivor_mapping, id_column, "left")
        .filter(f"new_id IS NULL OR new_id = {id_column}")
        .withColumn("session_id", F.coalesce("survivor", "session_id"))
        .select(rows.columns)
    )


def _remap_player_ids(
    rows: DataFrame, column: str, player_mapping: DataFrame
) -> DataFrame:
    changed_ids = player_mapping.filter("player_id != new_id").selectExpr(
        f"player_id AS {column}", "new_id"
    )
    return rows.join(changed_ids, column, "left").withColumn(
        column, F.coalesce("new_id", column)
    )
