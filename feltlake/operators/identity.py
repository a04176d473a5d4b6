"""Resolve each nickname to one global player identity across all sessions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feltlake.functions.text import key
from feltlake.operators.novelty import ELEMENT_ORDER
from feltlake.plans.parallel import union_by_name
from feltlake.plans.skew import first_per_key, lookup_join


def distinct_player_names(candidates: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate shredded player elements by nickname, keeping the first occurrence."""
    occurrences = candidates.select(
        "name_key", "player_name", *ELEMENT_ORDER, *extra_columns
    )
    return first_per_key(occurrences, ["name_key"], ELEMENT_ORDER)


def merge_global_players(
    global_players: DataFrame, names: DataFrame, now: datetime
) -> DataFrame:
    """Build the global player rows to upsert for the incoming ``names``.

    An existing name keeps its id and spelling, and its ``last_seen`` is set to ``now``. A new name is
    flagged ``inserted`` and uses its ``new_id`` from ``names``. Timestamps are load times, not game times.
    """
    stored = global_players.withColumn("name_key", key("player_name"))
    matched = lookup_join(
        stored, names.drop("player_name", "new_id"), ["name_key"], "inner"
    )
    unmatched = lookup_join(
        names, stored.select("name_key").distinct(), ["name_key"], "anti"
    )
    inserted = unmatched.withColumnRenamed("new_id", "global_player_id").withColumns(
        {"first_seen": F.lit(now), "inserted": F.lit(True)}
    )
    updated = matched.withColumn("inserted", F.lit(False))
    return union_by_name([updated, inserted]).withColumn("last_seen", F.lit(now))


def link_global_players(
    players: DataFrame, global_players: DataFrame, id_column: str = "global_player_id"
) -> DataFrame:
    """Set ``id_column`` to the lowest global id for each seat's ``name_key``, or null if unmatched."""
    id_lookup = global_players.groupBy(key("player_name").alias("name_key")).agg(
        F.min("global_player_id").alias(id_column)
    )
    return lookup_join(players.drop(id_column), id_lookup, ["name_key"])
