"""Approximate aggregates using mergeable sketches, so no task holds all values in memory."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.functions.text import key
from feltlake.operators.play import (
    AGGRESSIVE_TYPES,
    PLAY_ORDER,
    STREETS,
    chips,
    get_seats_with_times,
    has_action_type,
    normalize_actions,
)
from feltlake.plans.ordered import PRECEDING_FRAME, add_running_aggregates, total
from feltlake.schemas import ACTIONS, PLAYERS, SESSIONS, Table
from feltlake.sources.warehouse import Warehouse, read_tables, replace

DAILY_PLAYER_SKETCHES = Table(
    "daily_player_sketches",
    {"play_date": "date", "n_seats": "bigint", "sketch": "binary"},
    key=("play_date",),
)

PERCENTILES = (25, 50, 75, 90, 99)

# 2^14 HyperLogLog registers: at most 16 kB per day, with a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# Relative rank error is at most 1 / accuracy. Each task's summary has about this many entries.
_QUANTILE_ACCURACY = 1000
# This many frequent-item counters keep the count error below 0.03 percent of all rows.
_MAX_ITEMS_TRACKED = 10_000
_SKETCHES_PER_MERGE = 256


def approx_active_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: int = 30
) -> DataFrame:
    """Estimate distinct nicknames per day and over a trailing window of ``days`` days.

    Stores one sketch per day so :func:`estimate_active_players_between` can query any date range.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    sketches = (
        get_seats_with_times(warehouse.read(PLAYERS), warehouse.read(SESSIONS))
        .groupBy(F.col("start_time").cast("date").alias("play_date"))
        .agg(
            F.count("*").alias("n_seats"),
            F.hll_sketch_agg("name_key", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    warehouse.load("sketch active players", [replace(DAILY_PLAYER_SKETCHES, sketches)])
    return (
        warehouse.read(DAILY_PLAYER_SKETCHES)
        .selectExpr("*", f"explode(sequence(0, {days - 1:d})) AS age")
        .groupBy(F.date_add("play_date", "age").alias("play_date"))
        .agg(
            F.expr("max(IF(age = 0, n_seats, NULL)) AS n_seats"),
            _estimate_distinct_count(F.expr("IF(age = 0, sketch, NULL)")).alias(
                "daily_players"
            ),
            _estimate_distinct_count(F.col("sketch")).alias("monthly_players"),
        )
        .filter("n_seats IS NOT NULL")
    )


def estimate_active_players_between(
    warehouse: Warehouse, start_date: date, end_date: date
) -> int:
    """Estimate distinct nicknames over an inclusive date range from the stored sketches."""
    daily_sketches = warehouse.read(DAILY_PLAYER_SKETCHES).filter(
        F.col("play_date").between(start_date, end_date)
    )
    return daily_sketches.agg(_estimate_distinct_count(F.col("sketch"))).first()[0]


def compute_bet_sizes(actions: DataFrame) -> DataFrame:
    """Return normalized bets and raises with ``size`` as a fraction of the pot before each one."""
    # Whole cents sum exactly as doubles, and much faster than high-precision decimals.
    normalized = normalize_actions(actions).withColumn(
        "cents", F.rint(chips().cast("double") * 100)
    )
    actions_with_pot = add_running_aggregates(
        normalized, ["hand_id"], PLAY_ORDER, pot=total("cents", PRECEDING_FRAME)
    )
    is_valid_bet = (
        has_action_type(*AGGRESSIVE_TYPES)
        & F.col("street").isin(STREETS)
        & F.expr("cents > 0 AND pot > 0")
    )
    return actions_with_pot.filter(is_valid_bet).selectExpr(
        "*", "try_divide(cents / 100, pot / 100) AS size"
    )


def approx_bet_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of bet and raise sizes per street, relative to the pot."""
    (actions,) = read_tables(spark, data_dir, ACTIONS)
    quantiles = F.percentile_approx(
        "size", [p / 100 for p in PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        compute_bet_sizes(actions)
        .groupBy("street", "action_type")
        .agg(F.count("*").alias("n_actions"), quantiles.alias("quantiles"))
        .select("*", F.posexplode("quantiles").alias("place", "pot_fraction"))
        .withColumn("percent", F.get(F.lit(list(PERCENTILES)), "place"))
        .select("street", "action_type", "percent", "n_actions", "pot_fraction")
    )


def approx_heavy_players(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find heavy hitters (nicknames with at least ``min_share`` of all actions) in bounded memory.

    Nicknames more than ``tolerance`` below ``min_share`` are never reported. Each task builds one
    sketch, and sketches are merged in two levels, so raw names are never shuffled and no single
    task merges every sketch.
    """
    (actions,) = read_tables(spark, data_dir, ACTIONS)
    threshold = min_share - tolerance / 2
    names = actions.select(
        key("player_name").alias("name_key"),
        F.expr(f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS branch"),
    )
    partial_sketches = (
        names.filter("name_key IS NOT NULL")
        .groupBy("branch")
        .agg(
            F.count("*").alias("n"),
            F.expr(
                f"approx_top_k_accumulate(name_key, {_MAX_ITEMS_TRACKED}) AS sketch"
            ),
        )
    )
    # Without a grouping column, an empty partition would emit a sketch Spark cannot serialize.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("n").alias("total_actions"),
        F.expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED}) AS sketch"),
    )
    max_candidates = math.ceil(1 / (min_share - tolerance))
    return (
        merged.selectExpr(
            "*", f"inline(approx_top_k_estimate(sketch, {max_candidates}))"
        )
        .filter(F.col("count") >= F.col("total_actions") * threshold)
        .selectExpr("item AS name_key", "count AS estimated_actions", "total_actions")
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Return an aggregate expression that merges HLL sketches and estimates the distinct count.

    The estimate from an unmerged sketch depends on insertion order. Merging the sketch with itself
    makes the estimate depend only on the set of values.
    """
    merged = F.hll_union_agg(sketch)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))
