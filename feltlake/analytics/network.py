"""Player network reports: head-to-head records, co-occurrence and player pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.operators.play import resolve_name_keys, get_named_seats
from feltlake.plans.graphs import connected_components
from feltlake.plans.pairs import count_cooccurrences
from feltlake.plans.parallel import union_by_name
from feltlake.plans.scratch import checkpoint
from feltlake.plans.skew import lookup_join
from feltlake.schemas import ACTIONS, PLAYERS, RESULTS
from feltlake.sources.warehouse import read_tables


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record for each pair of nicknames that played a hand together.

    Counts the hands both acted in, and how many of those were won by only A, only B, or both.
    """
    actions, results, players = read_tables(spark, data_dir, ACTIONS, RESULTS, PLAYERS)
    player_flags = union_by_name(
        [
            actions.selectExpr(
                "hand_id", "player_id", "true AS played", "false AS won"
            ),
            results.filter("is_winner").selectExpr(
                "hand_id", "player_id", "true AS won"
            ),
        ]
    )
    participants = (
        resolve_name_keys(player_flags, players)
        .groupBy("hand_id", "name_key")
        .agg(F.max("played").alias("played"), F.max("won").alias("won"))
        .filter("played")
        .drop("played")
    )
    outcomes = {
        "n_hands": "true",
        "n_a_won": "a.won AND NOT b.won",
        "n_b_won": "b.won AND NOT a.won",
        "n_both_won": "a.won AND b.won",
    }
    return (
        count_cooccurrences(participants, "hand_id", probe=actions)
        .groupBy(
            F.col("a.name_key").alias("name_a"), F.col("b.name_key").alias("name_b")
        )
        .agg(
            *(
                F.expr(f"sum(IF({condition}, n_groups, 0)) AS {name}")
                for name, condition in outcomes.items()
            )
        )
    )


def find_co_occurring_players(players: DataFrame) -> DataFrame:
    """Return ``name_a``, ``name_b`` and ``n_sessions`` for pairs sharing at least two sessions.

    Such a pair must share a session that is neither player's largest. Each player's largest session
    is therefore excluded from candidate generation and checked afterwards (prefix filtering,
    Chaudhuri et al. 2006). Single-session players generate no candidates, and neither does a
    single oversized session.
    """
    seats = checkpoint(
        get_named_seats(players).select("session_id", "name_key").distinct()
    )
    session_sizes = seats.groupBy("session_id").agg(F.count("*").alias("crowd"))
    largest_sessions = checkpoint(
        lookup_join(seats, session_sizes, ["session_id"], "inner")
        .groupBy("name_key")
        .agg(F.max(F.struct("crowd", "session_id"))["session_id"].alias("session_id"))
    )
    prefix_seats = checkpoint(
        seats.join(largest_sessions, ["session_id", "name_key"], "anti")
    )
    pairs = (
        count_cooccurrences(prefix_seats, "session_id")
        .groupBy(
            F.col("a.name_key").alias("name_a"), F.col("b.name_key").alias("name_b")
        )
        .agg(F.sum("n_groups").alias("proposed"))
    )
    for side, other in ("ab", "ba"):
        pairs = lookup_join(
            pairs,
            largest_sessions.toDF(f"name_{side}", f"aside_{side}"),
            [f"name_{side}"],
        )
        other_seats = seats.selectExpr(
            f"session_id AS aside_{side}",
            f"name_key AS name_{other}",
            f"1 AS met_{side}",
        )
        pairs = lookup_join(pairs, other_seats, [f"aside_{side}", f"name_{other}"])
    # If each player is in the other's largest session, it is the same session, so count it once.
    return pairs.selectExpr(
        "name_a", "name_b", "proposed + coalesce(met_a, met_b, 0) AS n_sessions"
    ).filter("n_sessions > 1")


def player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nicknames into pools, the connected components of the co-occurrence graph.

    An edge joins two nicknames that share at least two sessions. Each pool is keyed by its first
    nickname in sort order. A nickname with no edges forms its own pool.
    """
    (players,) = read_tables(spark, data_dir, PLAYERS)
    edges = checkpoint(find_co_occurring_players(players).select("name_a", "name_b"))
    node_attributes = union_by_name(
        [
            get_named_seats(players).select("name_key"),
            edges.selectExpr("explode(array(name_a, name_b)) AS name_key", "1 AS link"),
            connected_components(edges).toDF("name_key", "root"),
        ]
    )
    members = node_attributes.groupBy("name_key").agg(
        F.coalesce(F.min("root"), "name_key").alias("pool_key"),
        F.count("link").alias("n_links"),
    )
    pool_sizes = members.groupBy("pool_key").agg(F.count("*").alias("pool_size"))
    members_with_size = lookup_join(members, pool_sizes, ["pool_key"])
    return members_with_size.select("name_key", "pool_key", "pool_size", "n_links")
