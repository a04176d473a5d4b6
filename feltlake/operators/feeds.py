"""Filter and deduplicate the tournament and cash feeds, whose rows may repeat or arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feltlake.functions.text import key
from feltlake.operators.play import get_named_seats
from feltlake.plans.skew import first_per_key


def filter_terms_by_kind(terms: DataFrame, kind: str) -> DataFrame:
    """Filter the header feed to its ``tournament`` or ``cash`` rows."""
    return terms.filter(key("kind") == kind)


def session_headers(terms: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Return ``session_id`` and ``columns`` from each session's first header of the given kind."""
    headers = filter_terms_by_kind(terms, kind).filter("session_id IS NOT NULL")
    projected = headers.select("session_id", "terms_id", *columns)
    return first_per_key(projected, ["session_id"], ["terms_id"]).drop("terms_id")


def tournament_entries(finishes: DataFrame, players: DataFrame) -> DataFrame:
    """Match finishes to named seats in their session and keep the first per session and ``name_key``."""
    matched = finishes.join(get_named_seats(players), ["player_id", "session_id"])
    return first_per_key(matched, ["session_id", "name_key"], ["result_id"])
