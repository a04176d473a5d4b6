"""Flatten parsed documents into typed rows.

Sessions, players and hands come from the documents alone. Actions and results also need the output
of :func:`feltlake.operators.novelty.build_load_plan`, which identifies new hands and seated players.
``extra_cols`` lists additional columns to pass through. Positions are 0-based unless noted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feltlake.functions.session_xml import (
    ACTION_FIELDS,
    GENERAL_FIELDS,
    HAND_FIELDS,
    PLAYER_FIELDS,
    RESULT_FIELDS,
)
from feltlake.functions.text import key
from feltlake.functions.values import is_true, read_value
from feltlake.plans.skew import join_document_facts
from feltlake.schemas import SESSION_DETAILS

_DOCUMENT_COLUMNS = ("session_key", "doc_id", "doc_order")


def shred_sessions(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one typed session header row per document."""
    return documents.select(
        *_DOCUMENT_COLUMNS,
        "session_code",
        "lake",
        _cast_field("general", "gametype", GENERAL_FIELDS).alias("game_format"),
        *_session_detail_columns(),
        _cast_field("general", "startdate", GENERAL_FIELDS).alias("start_time"),
        _cast_field("general", "enddate", GENERAL_FIELDS).alias("end_time"),
        *extra_cols,
    )


def shred_session_details(
    documents: DataFrame, field_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Extract the ten session detail columns from each document.

    Each column is read from the element with the same name, unless overridden in ``field_map``.
    """
    return documents.select(*_DOCUMENT_COLUMNS, *_session_detail_columns(field_map))


def shred_players(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per player element that has a name."""
    exploded = documents.selectExpr(
        *_DOCUMENT_COLUMNS, *extra_cols, "posexplode(players) AS (position, player)"
    )
    return exploded.select(
        *_DOCUMENT_COLUMNS,
        "position",
        key("player.name").alias("name_key"),
        F.col("player.name").alias("player_name"),
        _cast_field("player", "seat", PLAYER_FIELDS).alias("seat_number"),
        _cast_field("player", "chips", PLAYER_FIELDS).alias("starting_chips"),
        *extra_cols,
    ).filter("name_key IS NOT NULL")


def shred_hands(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per hand element with a valid number. ``extra_cols`` may include ``hand`` fields."""
    exploded = documents.selectExpr("*", "posexplode(hands) AS (position, hand)")
    return exploded.select(
        *_DOCUMENT_COLUMNS,
        "position",
        hand_number(F.col("hand.id")).alias("hand_number"),
        _cast_field("hand", "pot", HAND_FIELDS).alias("pot_size"),
        *extra_cols,
    ).filter("hand_number IS NOT NULL")


def resolve_actions(
    documents: DataFrame, load_plan: DataFrame, n_facts: int | None = None
) -> DataFrame:
    """Return one row per action by a seated player in a new hand, with a 1-based ``action_order``.

    ``documents`` must contain each hand's ``actions``. The ``hand`` column is the hand's entry in
    ``load_plan``, whose measured size may be passed as ``n_facts``; see ``skew.join_document_facts``.
    """
    hands = _explode_new_hands(
        documents, load_plan, n_facts, "actions", sequence_actions
    )
    return hands.selectExpr("*", "posexplode(entries) AS (place, action)").select(
        "session_key",
        "hand",
        F.expr("place + 1 AS action_order"),
        F.expr("player_ids[action.player] AS player_id"),
        F.expr("action.player AS player_name"),
        _cast_field("action", "street", ACTION_FIELDS).alias("street"),
        _cast_field("action", "type", ACTION_FIELDS).alias("action_type"),
        _cast_field("action", "amount", ACTION_FIELDS).alias("amount"),
    )


def sequence_actions(actions: Column) -> Column:
    """Filter a hand's actions to the players in ``player_ids`` and sort them in playing order.

    Actions are sorted by the numeric order attribute, with nulls first and ties in document order.
    Sorting within the array avoids a shuffle, and filtering first leaves no gaps in the numbering.
    Nearly all hands are already numbered 1, 2, 3, ... and skip the sort.
    """
    seated_actions = F.filter(
        actions, lambda action: F.map_contains_key("player_ids", action["player"])
    )
    sortable = F.transform(
        seated_actions,
        lambda action, position: F.struct(
            read_value(action["order"], ACTION_FIELDS["order"]).alias("order"),
            position.alias("position"),
            action.alias("action"),
        ),
    )
    expected_order = F.sequence(F.lit(1), F.array_size(actions)).cast("array<string>")
    return F.when(actions["order"] == expected_order, seated_actions).otherwise(
        F.sort_array(sortable)["action"]
    )


def resolve_results(
    documents: DataFrame, load_plan: DataFrame, n_facts: int | None = None
) -> DataFrame:
    """Return one row per result for a seated player in a new hand; see :func:`resolve_actions`.

    ``position`` is the 1-based index among all of the hand's results, including filtered-out ones.
    """
    hands = _explode_new_hands(
        documents, load_plan, n_facts, "results", lambda results: results
    )
    return (
        hands.selectExpr("*", "posexplode(entries) AS (place, result)")
        .select(
            "session_key",
            "hand",
            F.expr("place + 1 AS position"),
            F.expr("player_ids[result.player] AS player_id"),
            F.expr("result.player AS player_name"),
            _cast_field("result", "handrank", RESULT_FIELDS).alias("hand_rank"),
            is_true(F.col("result.winner")).alias("is_winner"),
            _cast_field("result", "winnings", RESULT_FIELDS).alias("winnings"),
        )
        .filter("player_id IS NOT NULL")
    )


def hand_number(id_text: Column) -> Column:
    """Parse a hand's ``id`` attribute as a number, returning null if it is invalid."""
    return read_value(id_text, HAND_FIELDS["id"])


def hand_numbers() -> Column:
    """Return the distinct valid hand numbers in a parsed document."""
    return F.array_distinct(F.array_compact(F.transform("hands.id", hand_number)))


def player_name_keys() -> Column:
    """Return the distinct player name keys in a parsed document."""
    return F.array_distinct(F.array_compact(F.transform("players.name", key)))


def is_listed_player(name: Column) -> Column:
    """Check whether the name's key is in the ``listed`` column, built by :func:`player_name_keys`."""
    return F.array_contains("listed", key(name)).eqNullSafe(True)


def _explode_new_hands(
    documents: DataFrame,
    load_plan: DataFrame,
    n_facts: int | None,
    array_col: str,
    transform_entries: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per new ``hand`` with only its ``entries``, to avoid duplicating whole documents."""

    def with_entries(hand: Column) -> Column:
        entries = transform_entries(F.get(array_col, hand["position"]))
        return F.struct(hand.alias("hand"), entries.alias("entries"))

    payloads = documents.select("doc_id", "session_key", array_col)
    joined = join_document_facts(payloads, load_plan, "doc_id", n_facts)
    return joined.select(
        "session_key", "player_ids", F.inline(F.transform("added", with_entries))
    )


def _cast_field(element: str, field: str, field_types: Mapping[str, str]) -> Column:
    return read_value(F.col(f"{element}.{field}"), field_types[field])


def _session_detail_columns(field_map: Mapping[str, str] | None = None) -> list[Column]:
    general = F.col("general")
    return [
        read_value(general[(field_map or {}).get(name, name)], dtype).alias(name)
        for name, dtype in SESSION_DETAILS.items()
    ]
