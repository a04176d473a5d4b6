"""Predict folds, showdown wins and player retention.

Each model is a logistic regression on features that Spark computes from the warehouse. The saved
model's folder and its holdout metrics are recorded in the ``models`` table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.functions.text import key
from feltlake.models.classifier import score, train_and_score
from feltlake.operators.play import (
    AGGRESSIVE_TYPES,
    PLAY_ORDER,
    STREETS,
    VOLUNTARY_TYPES,
    chips,
    get_seats_with_times,
    has_action_type,
    normalize_actions,
)
from feltlake.plans.ordered import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    ScanFn,
    count,
    max_aggregate,
    scan_groups,
    total,
)
from feltlake.plans.parallel import union_by_name
from feltlake.plans.scratch import checkpoint, spill
from feltlake.plans.skew import lookup_join
from feltlake.schemas import ACTIONS, PLAYERS, RESULTS, SESSIONS, Table
from feltlake.sources.warehouse import Warehouse, replace

RETURN_CUTOFF = date(2025, 7, 30)

# Hold out every fifth hand: it is scored but excluded from training.
_HOLDOUT_SQL = "hand_id % 5 = 0 AS held_out"

# Part of the fold model: how often each nickname folded in the training hands.
FOLD_TENDENCIES = Table(
    "fold_habits",
    {
        "name_key": "string",
        "preflop": "boolean",
        "n_faced": "bigint",
        "n_folded": "bigint",
    },
    key=("name_key", "preflop"),
)

# Pseudocount added to both folds and non-folds to smooth the fold tendency. The hand being
# predicted is excluded from the counts to avoid target leakage.
_TENDENCY_PRIOR_COUNT = 5
_FOLD_LOG_ODDS_SQL = (
    f"ln((n_folded - own_folded + {_TENDENCY_PRIOR_COUNT})"
    f" / (n_faced - n_folded - (own_faced - own_folded) + {_TENDENCY_PRIOR_COUNT}))"
)
_FOLD_BASE_FEATURES = (
    "habit",
    "price",
    "n_bets",
    "is_invested",
    "has_entered",
    "has_attacked",
)
_FOLD_FEATURES = (
    *(f"street = '{street}'" for street in STREETS),
    *(f"IF(preflop, double({feature}), 0)" for feature in _FOLD_BASE_FEATURES),
    *(f"IF(preflop, 0, double({feature}))" for feature in _FOLD_BASE_FEATURES),
)

# Per player, hand and street: capped counts of each action type, and the largest postflop bet size.
_BETTING_FEATURES = {
    f"{action_type}_{street}": f"least(count_if(street = '{street}' AND action_type = '{action_type}'), 3)"
    for street in STREETS
    for action_type in ("check", *VOLUNTARY_TYPES)
} | {
    f"size_{street}": f"max(IF(street = '{street}' AND action_type = 'bet', size, 0))"
    for street in STREETS[1:]
}
_SHOWDOWN_FEATURES = (
    "n_rivals = 0",
    "ln(n_rivals)",
    *(
        f"{name} - try_divide(all_{name} - {name}, n_rivals)"
        for name in _BETTING_FEATURES
    ),
)

_RETURN_FEATURES = (
    "ln(n_sessions)",
    "ln(n_days)",
    "ln(1 + days_idle)",
    "days_idle / days_known",
    "ln(n_days / (days_known + 30))",
    "ln(1 + n_recent)",
)


def fold_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the fold model and predict the fold probability for every fold, call and raise.

    Features cover the pot odds, prior betting and the player's fold tendency in other hands, but
    not the action itself or later ones. Use :func:`predict_folds` to score new hands.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    decisions = checkpoint(
        _build_fold_examples(warehouse.read(ACTIONS).selectExpr("*", _HOLDOUT_SQL))
    )
    tendencies = spill(
        decisions.filter("NOT held_out AND name_key IS NOT NULL")
        .groupBy(*FOLD_TENDENCIES.key)
        .agg(F.count("*").alias("n_faced"), F.count_if("label").alias("n_folded"))
    )
    examples = checkpoint(_add_fold_tendency(decisions, tendencies))
    tendencies_change = replace(FOLD_TENDENCIES, tendencies)
    scored = train_and_score(
        warehouse, "fold", examples, _FOLD_FEATURES, tendencies_change
    )
    return scored.selectExpr(
        "action_id", "held_out", "label AS folded", "chance AS p_fold"
    )


def predict_folds(warehouse: Warehouse, actions: DataFrame) -> DataFrame:
    """Score new hands' actions with the saved fold model; return ``action_id`` and ``p_fold``."""
    decisions = _build_fold_examples(actions.withColumn("held_out", F.lit(True)))
    scored = score(
        warehouse,
        "fold",
        _add_fold_tendency(decisions, warehouse.read(FOLD_TENDENCIES)),
    )
    return scored.selectExpr("action_id", "chance AS p_fold")


def showdown_win_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the showdown model and predict each player's win probability from betting alone.

    Features compare a player's betting on each street with that of the other players at showdown.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    player_features = checkpoint(
        _build_showdown_examples(warehouse.read(ACTIONS), warehouse.read(RESULTS))
    )
    hand_totals = player_features.groupBy("hand_id").agg(
        F.expr("count(*) - 1 AS n_rivals"),
        *(F.sum(name).alias(f"all_{name}") for name in _BETTING_FEATURES),
    )
    examples = checkpoint(
        lookup_join(player_features, hand_totals, ["hand_id"]).selectExpr(
            "*", _HOLDOUT_SQL
        )
    )
    return train_and_score(
        warehouse, "showdown", examples, _SHOWDOWN_FEATURES
    ).selectExpr("hand_id", "player_id", "held_out", "label AS won", "chance AS p_win")


def player_return_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = RETURN_CUTOFF,
    horizon_days: int = 60,
) -> DataFrame:
    """Predict how likely each nickname seen before ``cutoff`` is to play within ``horizon_days``.

    Training uses a cutoff one horizon earlier, so all training labels are known by ``cutoff``.
    Later activity is used only for evaluation.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    daily_activity = (
        get_seats_with_times(warehouse.read(PLAYERS), warehouse.read(SESSIONS))
        .withColumn("day", F.date_diff(F.col("start_time").cast("date"), F.lit(cutoff)))
        .groupBy("name_key", "day")
        .agg(F.count_distinct("session_id").alias("n"))
    )
    stack_cutoffs_sql = (
        f"stack(2, true, day, false, day + {horizon_days:d}) AS (held_out, day)"
    )
    examples = checkpoint(
        daily_activity.selectExpr("name_key", "n", stack_cutoffs_sql)
        .groupBy("name_key", "held_out")
        .agg(
            F.expr("sum(n) FILTER (WHERE day < 0) AS n_sessions"),
            F.expr("count_if(day < 0) AS n_days"),
            F.expr("-max(day) FILTER (WHERE day < 0) AS days_idle"),
            F.expr("-min(day) AS days_known"),
            F.expr(f"sum(IF(day BETWEEN -{horizon_days:d} AND -1, n, 0)) AS n_recent"),
            F.expr(f"any(day >= 0 AND day < {horizon_days:d}) AS label"),
        )
        .filter("n_days > 0")
    )
    scored = train_and_score(warehouse, "return", examples, _RETURN_FEATURES)
    return scored.filter("held_out").selectExpr(
        "name_key", "n_sessions", "days_idle", "label AS returned", "chance AS p_return"
    )


def _build_fold_examples(actions: DataFrame) -> DataFrame:
    """Build features for each action facing a bet, with its hand's share of the tendency counts."""
    preflop = F.col("street").eqNullSafe("preflop")
    faces_bet = has_action_type("fold", "call", "raise")
    is_fold = has_action_type("fold")
    is_aggressive = has_action_type(*AGGRESSIVE_TYPES)
    live_chips = F.when(has_action_type("ante"), 0).otherwise(F.col("chips"))

    def add_betting_state(hand_actions: DataFrame, scan: ScanFn) -> DataFrame:
        with_player_state = scan(
            hand_actions,
            ["hand_id", "name_key"],
            PLAY_ORDER,
            stake=total(live_chips, PRECEDING_FRAME),
            has_entered=max_aggregate(
                has_action_type(*VOLUNTARY_TYPES), PRECEDING_FRAME
            ),
            has_attacked=max_aggregate(is_aggressive, PRECEDING_FRAME),
            faced_early=count(faces_bet & preflop, UNBOUNDED_FRAME),
            faced_late=count(faces_bet & ~preflop, UNBOUNDED_FRAME),
            folded_early=count(is_fold & preflop, UNBOUNDED_FRAME),
            folded_late=count(is_fold & ~preflop, UNBOUNDED_FRAME),
        )
        return scan(
            with_player_state,
            ["hand_id"],
            PLAY_ORDER,
            pot=total("chips", PRECEDING_FRAME),
            top_stake=max_aggregate(F.col("stake") + live_chips, PRECEDING_FRAME),
            bets_early=count(is_aggressive & preflop, PRECEDING_FRAME),
            bets_late=count(is_aggressive & ~preflop, PRECEDING_FRAME),
        )

    normalized = normalize_actions(actions).withColumn("chips", chips().cast("double"))
    decisions = scan_groups(normalized, ["hand_id"], add_betting_state).filter(
        faces_bet
    )
    return decisions.withColumns({"preflop": preflop, "label": is_fold}).selectExpr(
        "action_id",
        "held_out",
        "label",
        "name_key",
        "street",
        "preflop",
        "has_entered",
        "has_attacked",
        "stake > 0 AS is_invested",
        "least(IF(preflop, bets_early, bets_late), 4) AS n_bets",
        f"{_quantize_sql('try_divide(top_stake - stake, top_stake - stake + pot)', 50)} AS price",
        "IF(held_out, 0, IF(preflop, faced_early, faced_late)) AS own_faced",
        "IF(held_out, 0, IF(preflop, folded_early, folded_late)) AS own_folded",
    )


def _add_fold_tendency(decisions: DataFrame, tendencies: DataFrame) -> DataFrame:
    return (
        lookup_join(decisions, tendencies, FOLD_TENDENCIES.key)
        .withColumn("habit", F.expr(_quantize_sql(_FOLD_LOG_ODDS_SQL, 20)))
        .select(
            "action_id", "held_out", "label", "street", "preflop", *_FOLD_BASE_FEATURES
        )
    )


def _build_showdown_examples(actions: DataFrame, results: DataFrame) -> DataFrame:
    """Compute ``_BETTING_FEATURES`` and a win ``label`` for each hand and player at showdown."""
    events = union_by_name(
        [
            normalize_actions(actions).withColumn("chips", chips().cast("double")),
            results.withColumn("showed", key("hand_rank").isNotNull()),
        ]
    )

    def add_pot(hand_events: DataFrame, scan: ScanFn) -> DataFrame:
        pot = total("chips", PRECEDING_FRAME)
        has_showdown = max_aggregate("showed", UNBOUNDED_FRAME)
        return scan(
            hand_events,
            ["hand_id"],
            [*PLAY_ORDER, "result_id"],
            pot=pot,
            contested=has_showdown,
        )

    return (
        scan_groups(events, ["hand_id"], add_pot)
        .filter("contested")
        .withColumn(
            "size", F.expr(_quantize_sql("IF(pot > 0, least(chips / pot, 2), 0)", 8))
        )
        .groupBy("hand_id", "player_id")
        .agg(
            F.expr("any(showed) AS showed"),
            F.expr("any(is_winner <=> true) AS label"),
            *(F.expr(sql).alias(name) for name, sql in _BETTING_FEATURES.items()),
        )
        .filter("showed")
    )


def _quantize_sql(expr: str, bins_per_unit: int) -> str:
    """Return SQL that quantizes a feature, so more examples aggregate into each training row."""
    return f"rint({bins_per_unit} * {expr}) / {bins_per_unit}"
