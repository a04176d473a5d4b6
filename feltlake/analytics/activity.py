"""Player activity reports: sittings, traffic and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feltlake.functions.text import key
from feltlake.functions.times import truncate_to_month
from feltlake.operators.play import get_seats_with_times, get_named_seats
from feltlake.plans.ordered import (
    PRECEDING_FRAME,
    ScanFn,
    max_aggregate,
    scan_groups,
    total,
)
from feltlake.plans.parallel import union_by_name
from feltlake.schemas import HANDS, PLAYERS, SESSIONS
from feltlake.sources.warehouse import read_tables


def merge_sessions_into_sittings(
    players: DataFrame, sessions: DataFrame, break_minutes: int = 30
) -> DataFrame:
    """Merge each nickname's sessions into sittings, split on gaps longer than ``break_minutes``.

    Uses a sweep line over session start and end events to avoid a self-join.
    """
    events = (
        get_seats_with_times(players, sessions)
        .filter("start_time < end_time")
        .select("name_key", "session_id", "start_time", "end_time")
        .distinct()
        .selectExpr(
            "name_key",
            "stack(2, start_time, 1, end_time, end_time, -1, NULL) AS (moment, change, ends)",
        )
        .groupBy("name_key", "moment")
        .agg(
            F.sum("change").alias("change"),
            F.count("ends").alias("opened"),
            F.max("ends").alias("ends"),
        )
    )

    def assign_sittings(df: DataFrame, scan: ScanFn) -> DataFrame:
        open_tables = total("change")
        prev_max_end = max_aggregate("ends", PRECEDING_FRAME)
        running_state = scan(
            df, ["name_key"], ["moment"], tables=open_tables, busy_until=prev_max_end
        )
        is_new_sitting = (
            f"(moment - busy_until <= INTERVAL {break_minutes:d} MINUTES) IS NOT TRUE"
        )
        sitting_start = max_aggregate(F.expr(f"IF({is_new_sitting}, moment, NULL)"))
        return scan(
            running_state, ["name_key"], ["moment"], sitting_start=sitting_start
        )

    return (
        scan_groups(
            events,
            ["name_key"],
            assign_sittings,
            probe=union_by_name([get_named_seats(players)] * 2),
        )
        .groupBy("name_key", "sitting_start")
        .agg(
            F.max("ends").alias("sitting_end"),
            F.sum("opened").alias("n_sessions"),
            F.max("tables").alias("peak_tables"),
        )
    )


def player_sittings(
    spark: SparkSession, data_dir: str, break_minutes: int = 30
) -> DataFrame:
    """List each nickname's sittings with the peak number of concurrent tables.

    A sitting ends when the player has had no active session for more than ``break_minutes``.
    """
    return merge_sessions_into_sittings(
        *read_tables(spark, data_dir, PLAYERS, SESSIONS), break_minutes
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, hands, seats and distinct players by lake, game and month, with subtotals.

    ``depth`` is the number of dimensions a row is grouped by; 0 is the grand total.
    """
    sessions, hands, players = read_tables(spark, data_dir, SESSIONS, HANDS, PLAYERS)
    dim_cols = ["lake", "game_key", "start_month"]
    count_cols = ["n_sessions", "n_hands", "n_seats"]
    session_dims = sessions.select(
        "session_id",
        "lake",
        key("game_format").alias("game_key"),
        truncate_to_month("start_time").alias("start_month"),
    )
    seats = players.select("session_id", key("player_name").alias("name_key"))
    child_counts = union_by_name(
        [
            hands.groupBy("session_id").agg(F.count("*").alias("n_hands")),
            seats.withColumn("n_seats", F.lit(1)),
        ]
    )
    counts = union_by_name(
        [
            child_counts.join(session_dims, "session_id"),
            session_dims.withColumn("n_sessions", F.lit(1)),
        ]
    )
    # Rollup duplicates every row once per level, so pre-aggregate by dimensions and nickname.
    return (
        counts.groupBy(*dim_cols, "name_key")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .rollup(*dim_cols)
        .agg(
            F.expr(f"{len(dim_cols)} - bit_count(grouping_id()) AS depth"),
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols),
            F.count_distinct("name_key").alias("n_players"),
        )
        .select("depth", *dim_cols, *count_cols, "n_players")
    )


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention, with nicknames grouped into cohorts by first active month.

    Months are based on play time, not upload time. Months with no returning players are omitted.
    """
    seats = get_seats_with_times(*read_tables(spark, data_dir, PLAYERS, SESSIONS))
    # Each player's set and each cohort's window partition are bounded by the number of months.
    return (
        seats.groupBy("name_key")
        .agg(F.collect_set(truncate_to_month("start_time")).alias("months"))
        .selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(F.count("*").alias("n_active"))
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_month"))
        )
        .selectExpr("*", "n_active / cohort_size AS retention")
    )
