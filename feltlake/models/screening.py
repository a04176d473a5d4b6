"""Bot and collusion detection.

There is no labeled data to train on, so each signal is scored as a log-likelihood ratio (LLR): the
natural log of how much more likely the observed play is for a cheater than for a normal player.
This evidence is additive across signals, grows with sample size, and is negative for normal
behaviour. A flag marks hands for review; it is not proof of cheating.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.analytics.activity import merge_sessions_into_sittings
from feltlake.analytics.network import find_co_occurring_players
from feltlake.analytics.sketches import compute_bet_sizes
from feltlake.operators.play import (
    AGGRESSIVE_TYPES,
    DECISION_TYPES,
    resolve_name_keys,
    get_seats_with_times,
    has_action_type,
    normalize_actions,
    get_named_seats,
    net_result,
    street_number,
)
from feltlake.plans.graphs import connected_components
from feltlake.plans.parallel import run_in_parallel, union_by_name
from feltlake.plans.scratch import checkpoint
from feltlake.plans.skew import lookup_join
from feltlake.schemas import ACTIONS, HANDS, PLAYERS, RESULTS, SESSIONS
from feltlake.sources.warehouse import read_tables

BOT_PRIOR = 0.01

# Bet sizes are grouped into overlapping bins, each two steps (10% of the pot) wide. The
# concentrations are the expected fractions of a bot's and a human's bets in their most common bin.
_BET_SIZE_BIN_WIDTH = 0.05
_BOT_BET_CONCENTRATION = 0.9
_HUMAN_BET_CONCENTRATION = 0.45
# Plausible limits for a dedicated human; each doubling beyond a limit adds a fixed amount of evidence.
_MAX_HUMAN_TABLES = 12
_MAX_HUMAN_HOURS = 14
_EVIDENCE_PER_DOUBLING = 8

# Fraction of their baseline aggression that colluding players show against each other.
_SOFT_PLAY_AGGRESSION = 0.25
# Evidence thresholds for anomalous co-occurrence, and for soft play or chip dumping.
_COOCCURRENCE_THRESHOLD = 5
_PLAY_ANOMALY_THRESHOLD = 7


def bot_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bot score from 0 to 1 for each nickname, along with the underlying signals.

    The signals are near-constant bet sizing relative to the pot, session start hours that are more
    uniform than the population's, and table counts or sitting durations beyond human limits.
    """
    actions, players, sessions = read_tables(
        spark, data_dir, ACTIONS, PLAYERS, SESSIONS
    )
    stamina_stats = (
        merge_sessions_into_sittings(players, sessions)
        .groupBy("name_key")
        .agg(
            F.max("peak_tables").alias("peak_tables"),
            F.expr(
                "max((sitting_end - sitting_start) div INTERVAL 1 MINUTE) / 60 AS longest_hours"
            ),
        )
        .selectExpr(
            "*",
            f"{_EVIDENCE_PER_DOUBLING} * (log2(greatest(peak_tables / {_MAX_HUMAN_TABLES}, 1))"
            f" + log2(greatest(longest_hours / {_MAX_HUMAN_HOURS}, 1))) AS stamina_evidence",
        )
    )
    signal_cols = ["sizing_evidence", "clock_evidence", "stamina_evidence"]
    # Clip negative evidence so that one strong signal is enough: a bot may keep human hours.
    evidence_sql = " + ".join(f"greatest({signal}, -1)" for signal in signal_cols)
    log_odds_sql = f"{math.log(BOT_PRIOR / (1 - BOT_PRIOR))} + {evidence_sql}"
    return (
        _bet_size_concentration(actions)
        .join(
            _score_start_hour_uniformity(get_seats_with_times(players, sessions)),
            "name_key",
            "full",
        )
        .join(stamina_stats, "name_key", "full")
        .fillna(0, ["n_bets", "n_hours", "peak_tables", "longest_hours", *signal_cols])
        .withColumn("bot_score", F.expr(f"1 / (1 + exp(-({log_odds_sql})))"))
        .withColumn("flagged", F.col("bot_score") >= 0.5)
    )


def collusion_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair of nicknames that shares far more sessions than expected by chance.

    A pair is ``flagged`` if its heads-up postflop pots also show much lower aggression than against
    other opponents, or a one-way flow of chips. Connected components of flagged pairs form rings,
    each identified by its first nickname in ``ring_key``.
    """
    actions, results, hands, players = read_tables(
        spark, data_dir, ACTIONS, RESULTS, HANDS, PLAYERS
    )
    candidate_pairs, heads_up = run_in_parallel(
        spark,
        [
            lambda: _find_cooccurring_pairs(players),
            lambda: checkpoint(_heads_up_stats(actions, results, hands, players)),
        ],
    )
    unpivot_sql = "stack(2, name_a, moves_a, attacks_a, name_b, moves_b, attacks_b)"
    player_totals = (
        heads_up.selectExpr(f"{unpivot_sql} AS (name, moves, attacks)")
        .groupBy("name")
        .sum()
    )
    pairs = candidate_pairs.join(heads_up, ["name_a", "name_b"], "left")
    for side in "ab":
        pairs = lookup_join(
            pairs,
            player_totals.toDF(f"name_{side}", "moves", "attacks"),
            [f"name_{side}"],
        )
        # Baseline aggression against all other opponents, smoothed with a prior of 3 in 9 decisions.
        expected_sql = f"moves_{side} * (attacks - attacks_{side} + 3) / (moves - moves_{side} + 9)"
        pairs = pairs.withColumn(f"expected_{side}", F.expr(expected_sql)).drop(
            "moves", "attacks"
        )

    soft_play_rate = f"{_SOFT_PLAY_AGGRESSION} * usual_aggression"
    soft_play_sql = _binomial_llr_sql(
        "moves_a + moves_b", "aggression", soft_play_rate, "usual_aggression"
    )
    # Half the squared z-score of the net transfer, assuming each pot is equally likely to go either way.
    chip_dumping_sql = "try_divide(blinds_to_a * blinds_to_a, 2 * blinds_squared)"
    scored_pairs = checkpoint(
        pairs.selectExpr(
            "name_a",
            "name_b",
            "n_sessions",
            "expected_sessions",
            "coalesce(n_duels, 0) AS n_duels",
            "(attacks_a + attacks_b) / (moves_a + moves_b) AS aggression",
            "(expected_a + expected_b) / (moves_a + moves_b) AS usual_aggression",
            "coalesce(blinds_to_a, 0) AS big_blinds_to_a",
            "company_evidence",
            f"coalesce({soft_play_sql}, 0) AS soft_play_evidence",
            f"coalesce({chip_dumping_sql}, 0) AS chip_passing_evidence",
            f"greatest(soft_play_evidence, chip_passing_evidence) >= {_PLAY_ANOMALY_THRESHOLD} AS flagged",
        )
    )
    rings = connected_components(
        scored_pairs.filter("flagged").select("name_a", "name_b")
    )
    return lookup_join(
        scored_pairs, rings.toDF("name_b", "ring_key"), ["name_b"]
    ).withColumn("ring_key", F.expr("IF(flagged, ring_key, NULL)"))


def _binomial_llr_sql(
    trials: str, observed_rate: str, alt_rate: str | float, null_rate: str | float
) -> str:
    """Build SQL for the binomial log-likelihood ratio of ``alt_rate`` versus ``null_rate``."""
    return (
        f"({trials}) * ({observed_rate} * ln(({alt_rate}) / ({null_rate}))"
        f" + (1 - {observed_rate}) * ln((1 - ({alt_rate})) / (1 - ({null_rate}))))"
    )


def _bet_size_concentration(actions: DataFrame) -> DataFrame:
    """Score the fraction of each nickname's bets in its most common size bin. Bins overlap."""
    bin_sql = f"floor(size / {_BET_SIZE_BIN_WIDTH})"
    evidence_sql = _binomial_llr_sql(
        "n_bets - 1", "bet_rigidity", _BOT_BET_CONCENTRATION, _HUMAN_BET_CONCENTRATION
    )
    return (
        compute_bet_sizes(actions)
        .filter("action_type = 'bet' AND name_key IS NOT NULL")
        .selectExpr("name_key", f"explode(array({bin_sql}, {bin_sql} - 1)) AS band")
        .groupBy("name_key", "band")
        .count()
        .groupBy("name_key")
        .agg(
            F.expr("sum(count) div 2 AS n_bets"),
            F.expr("2 * max(count) / sum(count) AS bet_rigidity"),
        )
        .selectExpr("*", f"{evidence_sql} AS sizing_evidence")
    )


def _score_start_hour_uniformity(seats: DataFrame) -> DataFrame:
    """Compute each nickname's LLR for uniform start hours versus the population distribution.

    Sessions on the same day are not independent, so each day contributes its mean LLR once.
    """
    start_hours = seats.selectExpr(
        "name_key", "date(start_time) AS day", "hour(start_time) AS hour"
    )
    distinct_starts = checkpoint(start_hours.distinct())
    hour_counts = dict(distinct_starts.groupBy("hour").count().collect())
    baseline_probs = [
        (hour_counts.get(hour, 0) + 1) / (sum(hour_counts.values()) + 24)
        for hour in range(24)
    ]
    hour_llr = F.get(F.lit([-math.log(24 * prob) for prob in baseline_probs]), "hour")
    return (
        distinct_starts.groupBy("name_key", "day")
        .agg(
            F.avg(hour_llr).alias("surprise"),
            F.expr("bit_or(shiftleft(1, hour)) AS hours"),
        )
        .groupBy("name_key")
        .agg(
            F.expr("bit_count(bit_or(hours)) AS n_hours"),
            F.sum("surprise").alias("clock_evidence"),
        )
    )


def _find_cooccurring_pairs(players: DataFrame) -> DataFrame:
    """Return pairs that share unusually many sessions given each player's session count."""
    seats = get_named_seats(players)
    n_sessions = seats.select("session_id").distinct().count()
    session_counts = seats.groupBy("name_key").agg(F.count_distinct("session_id"))
    pairs = find_co_occurring_players(players)
    for side in "ab":
        pairs = lookup_join(
            pairs,
            session_counts.toDF(f"name_{side}", f"volume_{side}"),
            [f"name_{side}"],
        )
    return pairs.selectExpr(
        "name_a",
        "name_b",
        "n_sessions",
        f"volume_a / {max(n_sessions, 1)} * volume_b AS expected_sessions",
        "IF(n_sessions > expected_sessions, n_sessions * ln(n_sessions / expected_sessions)"
        " - n_sessions + expected_sessions, 0) AS company_evidence",
    ).filter(f"company_evidence >= {_COOCCURRENCE_THRESHOLD}")


def _heads_up_stats(
    actions: DataFrame, results: DataFrame, hands: DataFrame, players: DataFrame
) -> DataFrame:
    """Aggregate action counts and chip transfers per pair over known hands played heads-up postflop."""
    is_postflop_decision = (street_number() > 0) & has_action_type(*DECISION_TYPES)
    events = union_by_name(
        [
            normalize_actions(actions).select(
                "hand_id",
                "player_id",
                "amount",
                is_postflop_decision.alias("move"),
                (is_postflop_decision & has_action_type(*AGGRESSIVE_TYPES)).alias(
                    "attack"
                ),
                F.when(has_action_type("big_blind"), F.col("amount")).alias("blind"),
            ),
            results.select("hand_id", "player_id", "winnings"),
        ]
    )
    active_player_sql = "IF(moves > 0, struct(name_key, moves, attacks, net), NULL)"
    # The transfer from b to a counts only chips that one lost and the other won, which excludes
    # rake and other players' chips.
    transfer_sql = (
        "greatest(least(a.net, -b.net), 0) - greatest(least(b.net, -a.net), 0)"
    )
    return (
        resolve_name_keys(events, players)
        .groupBy("hand_id", "name_key")
        .agg(
            F.count_if("move").alias("moves"),
            F.count_if("attack").alias("attacks"),
            net_result().cast("double").alias("net"),
            F.max("blind").alias("blind"),
        )
        .groupBy("hand_id")
        .agg(
            F.expr("count_if(moves > 0) AS n_contenders"),
            F.expr(f"min({active_player_sql}) AS a"),
            F.expr(f"max({active_player_sql}) AS b"),
            F.max("blind").alias("blind"),
        )
        .filter("n_contenders = 2")
        .join(hands, "hand_id", "semi")
        .selectExpr("a", "b", f"IF(blind > 0, ({transfer_sql}) / blind, 0) AS passed")
        .groupBy(
            F.col("a.name_key").alias("name_a"), F.col("b.name_key").alias("name_b")
        )
        .agg(
            F.count("*").alias("n_duels"),
            *(F.sum(f"{side}.moves").alias(f"moves_{side}") for side in "ab"),
            *(F.sum(f"{side}.attacks").alias(f"attacks_{side}") for side in "ab"),
            F.sum("passed").alias("blinds_to_a"),
            F.expr("sum(passed * passed) AS blinds_squared"),
        )
    )
