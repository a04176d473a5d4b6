"""Detect new sessions, players and hands in a batch of documents.

Results match loading the documents one at a time: deduplication keeps the first element by
``doc_order`` and position, and a document can only reference players listed in it or earlier.
Results are therefore independent of how documents are split into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feltlake.functions.text import key
from feltlake.plans.parallel import union_by_name
from feltlake.plans.skew import first_per_key, lookup_join

SEAT_KEY = ["session_key", "name_key"]
HAND_KEY = ["session_key", "hand_number"]
ELEMENT_ORDER = ["doc_order", "position"]


def session_key() -> Column:
    """Return a stored session's normalized code as ``session_key``."""
    return key("session_code").alias("session_key")


def get_stored_sessions(sessions: DataFrame) -> DataFrame:
    """Return the lowest stored ``session_id`` for each ``session_key``."""
    return (
        _get_session_keys(sessions)
        .groupBy("session_key")
        .agg(F.min("session_id").alias("session_id"))
    )


def get_stored_seats(sessions: DataFrame, players: DataFrame) -> DataFrame:
    """Return the lowest stored ``player_id`` for each ``session_key`` and ``name_key``."""
    player_keys = players.select(
        "session_id", "player_id", key("player_name").alias("name_key")
    )
    return (
        player_keys.filter("name_key IS NOT NULL")
        .join(_get_session_keys(sessions), "session_id")
        .groupBy(SEAT_KEY)
        .agg(F.min("player_id").alias("player_id"))
    )


def get_stored_hands(sessions: DataFrame, hands: DataFrame) -> DataFrame:
    """Return the distinct stored pairs of ``session_key`` and ``hand_number``."""
    numbered = hands.filter("hand_number IS NOT NULL")
    return (
        numbered.join(_get_session_keys(sessions), "session_id")
        .select(HAND_KEY)
        .distinct()
    )


def new_sessions(candidates: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the first header for each session code not yet loaded from any lake."""
    deduped = first_per_key(candidates, ["session_key"], ["doc_order"])
    return deduped.join(get_stored_sessions(sessions), "session_key", "anti")


def new_players(
    candidates: DataFrame, sessions: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the first element for each player name not yet stored for its session."""
    deduped = first_per_key(candidates, SEAT_KEY, ELEMENT_ORDER)
    return deduped.join(get_stored_seats(sessions, players), SEAT_KEY, "anti")


def new_hands(
    candidates: DataFrame, sessions: DataFrame, hands: DataFrame
) -> DataFrame:
    """Return the first element for each hand number not yet stored for its session."""
    deduped = first_per_key(candidates, HAND_KEY, ELEMENT_ORDER)
    return deduped.join(get_stored_hands(sessions, hands), HAND_KEY, "anti")


def union_seats(
    added_players: DataFrame, sessions: DataFrame, players: DataFrame
) -> DataFrame:
    """Union stored and added seats. ``since`` is the ``doc_order`` that added a seat, or null if stored."""
    added = added_players.selectExpr(*SEAT_KEY, "player_id", "doc_order AS since")
    return union_by_name([added, get_stored_seats(sessions, players)])


def build_load_plan(
    documents: DataFrame, seats: DataFrame, added_hands: DataFrame, *hand_columns: str
) -> DataFrame:
    """Build one row per document with new hands, holding the lookups for its actions and results.

    ``added`` lists the ``position`` and ``hand_columns`` of each new hand. ``player_ids`` maps the
    raw names in ``actors`` to player ids, for seats that exist as of that document.

    Actions make up most of the data, so they are never joined row by row. A plan row is no larger
    than its document and joins to it on a unique id, however many versions the session has.
    """
    actors = documents.selectExpr(
        "doc_id", "doc_order", "session_key", "explode(actors) AS spelling"
    ).withColumn("name_key", key("spelling"))
    matched_actors = lookup_join(actors, seats, SEAT_KEY, "inner").filter(
        "since IS NULL OR since <= doc_order"
    )
    lookups = [
        matched_actors.select(
            "doc_id", F.struct("spelling", "player_id").alias("seat")
        ),
        added_hands.select("doc_id", F.struct("position", *hand_columns).alias("hand")),
    ]
    return (
        union_by_name(lookups)
        .groupBy("doc_id")
        .agg(
            F.map_from_entries(F.collect_list("seat")).alias("player_ids"),
            F.sort_array(F.collect_list("hand")).alias("added"),
        )
        .filter("size(added) > 0")
    )


def _get_session_keys(sessions: DataFrame) -> DataFrame:
    return sessions.select("session_id", session_key()).filter(
        "session_key IS NOT NULL"
    )
