"""Poker constants, column expressions and warehouse views shared by the gameplay reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feltlake.defaults import CASH_LAKE
from feltlake.functions.text import key
from feltlake.functions.values import sum_money
from feltlake.plans.parallel import union_by_name
from feltlake.plans.skew import lookup_join
from feltlake.schemas import MONEY_TOTAL

STREETS = ["preflop", "flop", "turn", "river"]
FORCED_BET_TYPES = ["ante", "small_blind", "big_blind"]
DECISION_TYPES = ["fold", "check", "call", "bet", "raise"]
VOLUNTARY_TYPES = ["call", "bet", "raise"]
AGGRESSIVE_TYPES = ["bet", "raise"]

# Sort keys for actions within a hand and for a player's hands over time. Both sort nulls first.
PLAY_ORDER = ["action_order", "action_id"]
TIME_ORDER = ["start_time", "session_id", "unnumbered", "hand_number", "hand_id"]


def normalize_actions(actions: DataFrame) -> DataFrame:
    """Normalize ``street`` and ``action_type``, and replace ``player_name`` with ``name_key``."""
    return actions.withColumns(
        {
            "name_key": key("player_name"),
            "street": key("street"),
            "action_type": key("action_type"),
        }
    ).drop("player_name")


def filter_decisions(actions: DataFrame) -> DataFrame:
    """Normalize actions and keep the player decisions made on a known street."""
    normalized = normalize_actions(actions)
    return normalized.filter(
        F.col("street").isin(STREETS) & has_action_type(*DECISION_TYPES)
    )


def has_action_type(*action_types: str) -> Column:
    """Return whether a normalized action has one of the given types. Never null."""
    return F.col("action_type").isin(*action_types).eqNullSafe(True)


def street_number() -> Column:
    """Return a normalized action's street index, from 0 (preflop) to 3 (river), or null if unknown."""
    cases = " ".join(
        f"WHEN '{street}' THEN {number}" for number, street in enumerate(STREETS)
    )
    return F.expr(f"CASE street {cases} END")


def chips() -> Column:
    """Return an action's contribution to the pot, treating null and negative amounts as zero."""
    return F.greatest("amount", F.lit(0))


def get_named_seats(players: DataFrame) -> DataFrame:
    """Return ``player_id``, ``session_id`` and ``name_key`` for the seats that have a name."""
    seats = players.select(
        "player_id", "session_id", key("player_name").alias("name_key")
    )
    return seats.filter("name_key IS NOT NULL")


def resolve_name_keys(df: DataFrame, players: DataFrame) -> DataFrame:
    """Replace ``player_id`` with the seat's ``name_key``, dropping rows that match no named seat."""
    return df.join(get_named_seats(players).drop("session_id"), "player_id").drop(
        "player_id"
    )


def get_seats_with_times(players: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add session ``start_time`` and ``end_time`` to named seats, dropping those with no start time."""
    times = sessions.select("session_id", "start_time", "end_time")
    return lookup_join(
        get_named_seats(players),
        times.dropna(subset="start_time"),
        ["session_id"],
        "inner",
    )


def get_session_hands(sessions: DataFrame, hands: DataFrame) -> DataFrame:
    """Join hands to the given sessions and add the ``unnumbered`` flag used by ``TIME_ORDER``."""
    sortable = hands.withColumn("unnumbered", F.isnull("hand_number"))
    return lookup_join(sortable, sessions, ["session_id"], "inner")


def cash_sessions(sessions: DataFrame) -> DataFrame:
    """Filter to cash-game sessions and add ``currency_key``."""
    return sessions.filter(F.col("lake") == CASH_LAKE).withColumn(
        "currency_key", key("currency")
    )


def get_cash_flows(actions: DataFrame, results: DataFrame) -> DataFrame:
    """Union actions and results into rows of ``hand_id``, ``player_id`` and ``amount`` or ``winnings``."""
    return union_by_name(
        [
            actions.select("hand_id", "player_id", "amount"),
            results.select("hand_id", "player_id", "winnings"),
        ]
    )


def net_result() -> Column:
    """Aggregate cash flows as ``winnings`` minus ``amount``. Assumes each row has only one of the two."""
    return sum_money(F.coalesce("winnings", -F.col("amount")))


def compute_hand_net_results(
    hands: DataFrame, actions: DataFrame, results: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute ``wagered``, ``won`` and ``net`` per hand and ``name_key``, keeping the hand's columns.

    Cash flows are pre-aggregated per seat in the scan and filtered to ``hands`` before the name join.
    """
    per_seat = (
        get_cash_flows(actions, results)
        .groupBy("hand_id", "player_id")
        .agg(F.sum("amount").alias("amount"), F.sum("winnings").alias("winnings"))
    )
    return (
        resolve_name_keys(lookup_join(per_seat, hands, ["hand_id"], "inner"), players)
        .groupBy(*hands.columns, "name_key")
        .agg(sum_money("amount").alias("wagered"), sum_money("winnings").alias("won"))
        .withColumn("net", (F.col("won") - F.col("wagered")).cast(MONEY_TOTAL))
    )
