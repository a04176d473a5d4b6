"""Entity resolution for players who changed their nickname.

After a rename, one nickname goes inactive and a new one soon appears with a similar playing style
and opponents. Candidate pairs come from shared opponents, weighted by inverse frequency (IDF).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.functions.text import key
from feltlake.operators.play import (
    AGGRESSIVE_TYPES,
    VOLUNTARY_TYPES,
    get_seats_with_times,
    filter_decisions,
    has_action_type,
)
from feltlake.plans.ordered import add_running_aggregates, total
from feltlake.plans.pairs import count_cooccurrences, tiled_join
from feltlake.plans.parallel import run_in_parallel, union_by_name
from feltlake.plans.scratch import checkpoint
from feltlake.plans.skew import first_per_key, last_per_key, lookup_join
from feltlake.schemas import ACTIONS, GLOBAL_PLAYERS, PLAYERS, SESSIONS
from feltlake.sources.warehouse import read_tables

_TENDENCIES = ("enters", "raises", "attacks", "gives_up")
# Standard deviation of a tendency rate between players, and within one player over time.
_TENDENCY_BETWEEN_STD = 0.12
_TENDENCY_WITHIN_STD = 0.03
# The same standard deviations for pace, the log of sessions played per day.
_PACE_BETWEEN_STD = 0.8
_PACE_WITHIN_STD = 0.2
# Down-weight shared opponents: players meet in groups, so this evidence is highly correlated.
_OPPONENT_WEIGHT = 0.1

_PAIR_KEY = ["old_key", "new_key"]


def nickname_change_matching(
    spark: SparkSession, data_dir: str, max_gap_days: int = 60, min_score: float = 3.0
) -> DataFrame:
    """Find pairs of global players who may be the same person under an old and a new nickname.

    The new name must first appear within ``max_gap_days`` after the old one was last seen, and
    their shared opponents must be rare enough to identify a single player. ``score`` sums the style
    and opponent evidence, minus a penalty for the gap. Only mutual best matches are returned, so
    each player appears at most once as the old name and once as the new.
    """
    global_players, players, sessions, actions = read_tables(
        spark, data_dir, GLOBAL_PLAYERS, PLAYERS, SESSIONS, ACTIONS
    )
    seats = get_seats_with_times(players, sessions)
    profiles, opponents = run_in_parallel(
        spark,
        [
            lambda: checkpoint(_build_player_profiles(global_players, seats, actions)),
            lambda: checkpoint(_find_opponents(seats)),
        ],
    )
    pairs = _find_pairs_by_shared_opponents(profiles, opponents, max_gap_days)
    for role in ("old", "new"):
        role_profiles = profiles.select(
            F.col("name_key").alias(f"{role}_key"), F.struct("*").alias(role)
        )
        pairs = lookup_join(pairs, role_profiles, [f"{role}_key"], "inner")

    scored = checkpoint(
        pairs.selectExpr(
            "old.global_player_id AS old_global_id",
            "new.global_player_id AS new_global_id",
            "old.player_name AS old_name",
            "new.player_name AS new_name",
            "new.first_day - old.last_day AS gap_days",
            "n_shared_opponents",
            f"round({' + '.join([_pace_llr_sql(), *map(_tendency_llr_sql, _TENDENCIES)])}, 6) AS style_evidence",
            f"round({_OPPONENT_WEIGHT} * rarity, 6) AS opponent_evidence",
            f"round(style_evidence + opponent_evidence - gap_days / {max_gap_days:d}, 6) AS score",
        ).filter(F.col("score") >= min_score)
    )
    id_columns = ["old_global_id", "new_global_id"]
    best_successor = last_per_key(scored, ["old_global_id"], ["score", *id_columns])
    best_predecessor = last_per_key(scored, ["new_global_id"], ["score", *id_columns])
    return best_successor.join(best_predecessor, id_columns, "semi").select(
        scored.columns
    )


def _build_player_profiles(
    global_players: DataFrame, seats: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return each global player's first and last active day, and hits and tries per tendency."""
    identities = first_per_key(
        global_players.select(
            key("player_name").alias("name_key"), "global_player_id", "player_name"
        ),
        ["name_key"],
        ["global_player_id"],
    )
    active_periods = seats.groupBy("name_key").agg(
        F.expr("unix_date(date(min(start_time))) AS first_day"),
        F.expr("unix_date(date(max(start_time))) AS last_day"),
        F.count("*").alias("n_seats"),
    )
    preflop = F.col("street") == "preflop"
    tendency_conditions = {
        "enters": (preflop, has_action_type(*VOLUNTARY_TYPES)),
        "raises": (
            preflop & has_action_type(*VOLUNTARY_TYPES),
            has_action_type(*AGGRESSIVE_TYPES),
        ),
        "attacks": (~preflop & has_action_type("check", "bet"), has_action_type("bet")),
        "gives_up": (
            ~preflop & has_action_type("fold", "call", "raise"),
            has_action_type("fold"),
        ),
    }

    def aggregate_tendency(name: str) -> Column:
        is_opportunity, is_hit = tendency_conditions[name]
        n_hits = F.count_if(is_opportunity & is_hit)
        n_opportunities = F.count_if(is_opportunity)
        return F.struct(n_hits.alias("hits"), n_opportunities.alias("tries")).alias(
            name
        )

    tendencies = (
        filter_decisions(actions)
        .groupBy("name_key")
        .agg(*map(aggregate_tendency, _TENDENCIES))
    )
    return identities.join(active_periods, "name_key").join(tendencies, "name_key")


def _find_opponents(seats: DataFrame) -> DataFrame:
    """Return every (``name_key``, ``opponent``) pair that shared a session, in both directions."""
    names = seats.select("session_id", "name_key").distinct()
    pairs = (
        count_cooccurrences(names, "session_id", probe=seats)
        .select("a", "b")
        .distinct()
    )
    return pairs.selectExpr(
        "stack(2, a.name_key, b.name_key, b.name_key, a.name_key) AS (name_key, opponent)"
    )


def _find_pairs_by_shared_opponents(
    profiles: DataFrame, opponents: DataFrame, max_gap_days: int
) -> DataFrame:
    """Pair consecutively active names whose shared opponents' total IDF reaches ``ln(n_names)``.

    Uses prefix filtering: a name's most common opponents, whose cumulative IDF is below the
    threshold, cannot produce a match on their own. They are excluded from candidate generation and
    only looked up for existing candidates. This avoids a join explosion on very common opponents
    without losing any matches.
    """
    n_names = max(opponents.select("name_key").distinct().count(), 2)
    idf_threshold = math.log(n_names)
    opponent_idf = opponents.groupBy("opponent").agg(
        F.expr(f"ln({n_names} / count(*)) AS rarity")
    )
    active_periods = profiles.select("name_key", "first_day", "last_day")
    weighted = lookup_join(
        lookup_join(opponents, opponent_idf, ["opponent"]),
        active_periods,
        ["name_key"],
        "inner",
    )
    flagged_opponents = checkpoint(
        add_running_aggregates(
            checkpoint(weighted),
            ["name_key"],
            ["rarity", "opponent"],
            so_far=total("rarity"),
        ).withColumn("common", F.col("so_far") < idf_threshold)
    )

    def time_bucket_sql(day_column: str) -> str:
        return f"floor({day_column} / {max_gap_days:d})"

    rare_opponents = flagged_opponents.filter("NOT common")
    old_side = rare_opponents.selectExpr(
        "name_key AS old_key",
        "opponent",
        "rarity",
        "last_day",
        f"explode(array({time_bucket_sql('last_day')}, {time_bucket_sql('last_day')} + 1)) AS period",
    )
    new_side = rare_opponents.selectExpr(
        "name_key AS new_key",
        "opponent",
        "first_day",
        f"{time_bucket_sql('first_day')} AS period",
    )
    candidate_pairs = checkpoint(
        tiled_join(old_side, new_side, ["opponent", "period"])
        .filter(f"first_day - last_day BETWEEN 1 AND {max_gap_days:d}")
        .groupBy(_PAIR_KEY)
        .agg(F.sum("rarity").alias("rarity"), F.count("*").alias("n"))
    )

    def match_common_opponents(role: str, other_role: str) -> DataFrame:
        common_opponents = flagged_opponents.filter("common").selectExpr(
            f"name_key AS {role}_key", "opponent", "rarity"
        )
        other_opponents = flagged_opponents.selectExpr(
            f"name_key AS {other_role}_key", "opponent"
        )
        candidates = candidate_pairs.select(_PAIR_KEY).join(
            common_opponents, f"{role}_key"
        )
        return candidates.join(
            other_opponents, [f"{other_role}_key", "opponent"], "semi"
        )

    common_matches = union_by_name(
        [match_common_opponents("old", "new"), match_common_opponents("new", "old")]
    ).distinct()
    return (
        union_by_name([candidate_pairs, common_matches.withColumn("n", F.lit(1))])
        .groupBy(_PAIR_KEY)
        .agg(F.sum("rarity").alias("rarity"), F.sum("n").alias("n_shared_opponents"))
        .filter(F.col("rarity") >= idf_threshold)
    )


def _tendency_llr_sql(habit: str) -> str:
    old, new = f"old.{habit}", f"new.{habit}"
    pooled_rate = f"(({old}.hits + {new}.hits + 1) / ({old}.tries + {new}.tries + 2))"
    return _same_player_llr_sql(
        f"try_divide({old}.hits, {old}.tries) - try_divide({new}.hits, {new}.tries)",
        f"{pooled_rate} * (1 - {pooled_rate}) * (try_divide(1, {old}.tries) + try_divide(1, {new}.tries))",
        _TENDENCY_WITHIN_STD,
        _TENDENCY_BETWEEN_STD,
    )


def _pace_llr_sql() -> str:
    old, new = (
        f"ln({r}.n_seats / ({r}.last_day - {r}.first_day + 30))" for r in ("old", "new")
    )
    return _same_player_llr_sql(
        f"{old} - {new}",
        "1 / old.n_seats + 1 / new.n_seats",
        _PACE_WITHIN_STD,
        _PACE_BETWEEN_STD,
    )


def _same_player_llr_sql(
    difference: str, sampling_variance: str, within_std: float, between_std: float
) -> str:
    """Return SQL for the log-likelihood ratio of a difference: same player vs. different players."""
    same_player_var = f"({sampling_variance} + {2 * within_std**2}D)"
    diff_player_var = f"({same_player_var} + {2 * between_std**2}D)"
    return f"coalesce((ln({diff_player_var} / {same_player_var}) + pow({difference}, 2) * (1 / {diff_player_var} - 1 / {same_player_var})) / 2, 0)"
