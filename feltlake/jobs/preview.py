"""Dry runs of the shredder that preview, per table, the rows pending documents would insert.

Documents are processed in lake and id order, and elements are deduplicated by key, keeping the
first occurrence. Rows are identified by natural keys (``session_key``, ``name_key``,
``hand_number``) rather than surrogate ids. Each job parses only the part of the XML it needs.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.functions.session_xml import FULL_PROJECTION, GENERAL_FIELDS, Projection
from feltlake.functions.text import key
from feltlake.operators import elements, identity, novelty, rejects
from feltlake.operators.documents import loadable_documents, parse_documents
from feltlake.operators.keys import assign_keys, next_id
from feltlake.operators.shred import split_hands
from feltlake.plans.parallel import run_in_parallel, spread, union_by_name
from feltlake.plans.scratch import checkpoint, spill
from feltlake.plans.skew import lookup_join
from feltlake.schemas import (
    GLOBAL_PLAYERS,
    HANDS,
    PLAYERS,
    REJECTED_ELEMENTS,
    SESSION_DETAILS,
    SESSIONS,
)
from feltlake.sources.lake import read_pending
from feltlake.sources.warehouse import Warehouse, upsert


def shred_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed header of each new session, taken from its first pending document.

    Missing or invalid values become null; the row is not dropped.
    """
    warehouse = Warehouse(spark, data_dir)
    headers = elements.shred_sessions(
        _parse_pending_documents(warehouse, Projection(tuple(GENERAL_FIELDS)))
    )
    return novelty.new_sessions(headers, warehouse.read(SESSIONS)).select(
        "session_key",
        "session_code",
        "doc_id",
        "lake",
        "game_format",
        *SESSION_DETAILS,
        "start_time",
        "end_time",
    )


def shred_session_details(
    spark: SparkSession, data_dir: str, field_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the ten typed detail columns of every pending document, even for existing sessions.

    ``field_map`` maps a column to its source XML element, for clients that use a different name.
    """
    source_fields = tuple(
        dict.fromkeys([*SESSION_DETAILS, *(field_map or {}).values()])
    )
    documents = _parse_pending_documents(
        Warehouse(spark, data_dir), Projection(source_fields)
    )
    details = elements.shred_session_details(documents, field_map)
    return details.select("doc_id", "session_key", *SESSION_DETAILS)


def shred_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seats that are new to their session, with the name's existing global id if any."""
    warehouse = Warehouse(spark, data_dir)
    seats = elements.shred_players(
        _parse_pending_documents(warehouse, Projection(players=True))
    )
    new_players = novelty.new_players(
        seats, warehouse.read(SESSIONS), warehouse.read(PLAYERS)
    )
    linked_players = identity.link_global_players(
        new_players, warehouse.read(GLOBAL_PLAYERS), "stored_global_id"
    )
    return linked_players.select(
        "session_key",
        "name_key",
        "doc_id",
        "player_name",
        "seat_number",
        "starting_chips",
        "stored_global_id",
    )


def distinct_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct nicknames in pending documents, keeping the first spelling of each."""
    documents = _parse_pending_documents(
        Warehouse(spark, data_dir), Projection(players=True)
    )
    names = identity.distinct_player_names(elements.shred_players(documents))
    return names.select("name_key", "player_name")


def shred_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hands that are new to their session, such as those appended to a loaded file."""
    warehouse = Warehouse(spark, data_dir)
    hands = elements.shred_hands(
        _parse_pending_documents(warehouse, Projection(hands=True))
    )
    new_hands = novelty.new_hands(
        hands, warehouse.read(SESSIONS), warehouse.read(HANDS)
    )
    return new_hands.select("session_key", "hand_number", "doc_id", "pot_size")


def shred_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions of new hands, numbered consecutively in playing order.

    An action is kept only if its player is seated, meaning already stored for the session or
    listed in the same or an earlier document of that session.
    """
    projection = Projection(players=True, hands=True, actions=True)
    return elements.resolve_actions(
        *_load_pending_with_decisions(Warehouse(spark, data_dir), projection)
    ).select(
        "session_key",
        "hand.hand_number",
        "action_order",
        key("player_name").alias("name_key"),
        "street",
        "action_type",
        "amount",
    )


def shred_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of new hands with a winner flag, for seated players only."""
    projection = Projection(players=True, hands=True, results=True)
    return elements.resolve_results(
        *_load_pending_with_decisions(Warehouse(spark, data_dir), projection)
    ).select(
        "session_key",
        "hand.hand_number",
        "position",
        key("player_name").alias("name_key"),
        "hand_rank",
        "is_winner",
        "winnings",
    )


def shred_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each pending document's invalid elements and count them by entity and reason.

    Documents are validated independently, so a player who exists only in the warehouse is treated
    as unknown. This allows a single pass from the lake to ``rejected_elements`` with no joins.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    parsed = parse_documents(spread(read_pending(warehouse)), FULL_PROJECTION)
    rejected_records = rejects.build_standalone_rejects(
        rejects.add_validation_errors(parsed)
    )
    parts = warehouse.load("rejects", [upsert(REJECTED_ELEMENTS, rejected_records)])
    written_records = warehouse.read_parts(REJECTED_ELEMENTS, parts)
    return written_records.groupBy("doc_id", "entity", "reason").agg(
        F.count("*").alias("n")
    )


def assign_identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless ids to new sessions and hands in load order, continuing from the stored ids.

    Intended for exports to a database with identity columns. Each hand includes the id of its
    session, whether new or existing.
    """
    warehouse = Warehouse(spark, data_dir)
    sessions = warehouse.read(SESSIONS)
    hands = warehouse.read(HANDS)
    parsed = _parse_pending_documents(warehouse, Projection(hands=True))
    documents, first_session_id, first_hand_id = run_in_parallel(
        spark,
        [
            partial(
                checkpoint, parsed.select("session_key", "doc_id", "doc_order", "hands")
            ),
            partial(next_id, sessions, "session_id"),
            partial(next_id, hands, "hand_id"),
        ],
    )
    hand_keys = elements.shred_hands(documents).select(
        *novelty.HAND_KEY, *novelty.ELEMENT_ORDER
    )
    new_sessions = novelty.new_sessions(
        documents.select("session_key", "doc_order"), sessions
    )
    new_hands = novelty.new_hands(hand_keys, sessions, hands)
    new_sessions, new_hands = run_in_parallel(
        spark,
        [
            partial(
                assign_keys, new_sessions, ["doc_order"], "session_id", first_session_id
            ),
            partial(
                assign_keys, new_hands, novelty.ELEMENT_ORDER, "hand_id", first_hand_id
            ),
        ],
    )
    session_ids = union_by_name(
        [novelty.get_stored_sessions(sessions), new_sessions.drop("doc_order")]
    )
    return union_by_name(
        [
            lookup_join(new_hands, session_ids, ["session_key"]).selectExpr(
                "'hand' AS entity",
                "hand_id AS new_id",
                "session_key",
                "hand_number",
                "session_id",
            ),
            new_sessions.selectExpr(
                "'session' AS entity",
                "session_id AS new_id",
                "session_key",
                "session_id",
            ),
        ]
    )


def _parse_pending_documents(warehouse: Warehouse, parts: Projection) -> DataFrame:
    """Return the loadable pending documents, parsed with the given projection."""
    return loadable_documents(read_pending(warehouse), parts)


def _load_pending_with_decisions(
    warehouse: Warehouse, parts: Projection
) -> tuple[DataFrame, DataFrame]:
    """Return the pending documents and the load plan used to resolve their actions or results."""
    sessions = warehouse.read(SESSIONS)
    players = warehouse.read(PLAYERS)
    documents = spill(
        split_hands(_parse_pending_documents(warehouse, parts), parts, "doc_order")
    )
    seats = elements.shred_players(documents).select(
        *novelty.SEAT_KEY, *novelty.ELEMENT_ORDER
    )
    # Dry runs do not assign ids; any placeholder value marks a player as seated.
    new_players = novelty.new_players(seats, sessions, players).withColumn(
        "player_id", F.lit(0)
    )
    seated_players = novelty.union_seats(new_players, sessions, players)
    hands = elements.shred_hands(documents).drop("pot_size")
    new_hands = novelty.new_hands(hands, sessions, warehouse.read(HANDS))
    return documents, novelty.build_load_plan(
        documents, seated_players, new_hands, "hand_number"
    )
