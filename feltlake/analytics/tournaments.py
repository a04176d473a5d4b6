"""Tournament results: return on investment, blind levels and skill ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.functions.text import key
from feltlake.functions.values import sum_money
from feltlake.operators.feeds import session_headers, tournament_entries
from feltlake.plans.graphs import iterate
from feltlake.plans.kernels import reciprocal_sums
from feltlake.plans.ordered import (
    UNBOUNDED_FRAME,
    ScanFn,
    count,
    max_aggregate,
    scan_groups,
)
from feltlake.plans.parallel import once
from feltlake.plans.scratch import spill
from feltlake.plans.skew import lookup_join
from feltlake.schemas import (
    FINISHES_FEED,
    MONEY,
    MONEY_TOTAL,
    PLAYERS,
    SESSIONS,
    TERMS_FEED,
)
from feltlake.sources.warehouse import read_tables

# A blind level with its start and end offsets, in minutes from the start of the session.
_TIMED_LEVEL_SCHEMA = (
    f"struct<level_number:int,big_blind:{MONEY},ante:{MONEY},starts:bigint,ends:bigint>"
)


def tournament_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, cashes, wins and return on investment per nickname and currency.

    An entry costs the buy-in plus the rake. Only a nickname's first reported finish per tournament
    is used, and only if the player is seated in that session.
    """
    finishes, terms, sessions, players = read_tables(
        spark, data_dir, FINISHES_FEED, TERMS_FEED, SESSIONS, PLAYERS
    )
    tournaments = session_headers(terms, "tournament", "buy_in", "rake").join(
        sessions.select("session_id", key("currency").alias("currency_key")),
        "session_id",
    )
    return (
        lookup_join(
            tournament_entries(finishes, players), tournaments, ["session_id"], "inner"
        )
        .groupBy("name_key", "currency_key")
        .agg(
            F.count("*").alias("n_entries"),
            F.expr("count_if(payout > 0) AS n_cashes"),
            F.expr("count_if(finishing_place = 1) AS n_wins"),
            (sum_money("buy_in") + sum_money("rake")).cast(MONEY_TOTAL).alias("cost"),
            sum_money("payout").alias("payouts"),
        )
        .selectExpr("*", "try_divide(double(payouts - cost), double(cost)) AS roi")
    )


def blind_level_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blind level that was active when each tournament session ended.

    Levels run consecutively by number from the session's start. If the session ran past the end of
    the schedule, the last level is returned and ``past_schedule`` is set.
    """
    terms, sessions = read_tables(spark, data_dir, TERMS_FEED, SESSIONS)
    session_durations = sessions.filter("start_time <= end_time").selectExpr(
        "session_id",
        "start_time",
        "(end_time - start_time) div INTERVAL 1 MINUTE AS minutes",
    )
    valid_levels = F.expr(
        "filter(blind_levels, l -> l.level_number IS NOT NULL AND l.duration_min > 0)"
    )
    # The sort is stable, so levels with duplicate numbers keep their original order.
    schedule = F.array_sort(
        valid_levels,
        lambda a, b: F.signum(
            a["level_number"].cast("bigint") - b["level_number"]
        ).cast("int"),
    )

    def advance_level(current: Column, level: Column) -> Column:
        start = F.coalesce(current["ends"], F.lit(0))
        end = start + level["duration_min"]
        next_level = F.struct(
            level["level_number"], level["big_blind"], level["ante"], start, end
        )
        is_new_level = ~level["level_number"].eqNullSafe(current["level_number"])
        has_started = is_new_level & (start <= F.col("minutes"))
        return F.when(has_started, next_level.cast(_TIMED_LEVEL_SCHEMA)).otherwise(
            current
        )

    return (
        session_durations.join(
            session_headers(terms, "tournament", "blind_levels"), "session_id"
        )
        .withColumn(
            "level",
            once(
                F.aggregate(
                    schedule, F.lit(None).cast(_TIMED_LEVEL_SCHEMA), advance_level
                )
            ),
        )
        .filter("level IS NOT NULL")
        .selectExpr(
            "session_id",
            "level.level_number",
            "level.big_blind",
            "level.ante",
            "start_time + level.starts * INTERVAL 1 MINUTE AS level_start",
            "level.ends <= minutes AS past_schedule",
        )
    )


def tournament_skill_rating(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Fit a skill rating per nickname from finishing places, adjusted for opponent strength.

    Each pair of players with different places in a session counts as one game. Ratings are
    Bradley-Terry strengths, fitted with the MM algorithm of Hunter (2004). As regularization, every
    player gets one win and one loss against a dummy opponent of strength 1, which keeps ratings
    finite and on a common scale.

    The pairs are never materialized. A sum over a player's games is the sum over the whole field
    minus the sum over the player's tie group, each computed within a row.
    """
    finishes, players = read_tables(spark, data_dir, FINISHES_FEED, PLAYERS)
    members = spill(
        _build_field_and_tie_groups(finishes.filter("finishing_place >= 1"), players)
    )
    group_keys = ["session_id", "tied_place"]

    def update_ratings(ratings: DataFrame) -> DataFrame:
        rated_members = lookup_join(
            members, ratings.select("name_key", "rating"), ["name_key"], "inner"
        )
        n_wins_sql = "sum(wins) FILTER (WHERE is_own_tile)"
        reciprocal_sum_sql = (
            "sum(sign * (reciprocals - int(is_own_tile) / (2 * rating)))"
        )
        return (
            reciprocal_sums(rated_members, group_keys, "name_key", "rating")
            .groupBy("name_key")
            .agg(
                F.expr(
                    "sum(sign * (n_members - 1)) FILTER (WHERE is_own_tile) AS n_games"
                ),
                F.expr(f"{n_wins_sql} AS n_wins"),
                F.expr(
                    f"({n_wins_sql} + 1) / (2 / (max(rating) + 1) + {reciprocal_sum_sql}) AS rating"
                ),
            )
        )

    initial_ratings = members.selectExpr("name_key", "1D AS rating").distinct()
    return iterate(initial_ratings, update_ratings, iterations, store_every=3)


def _build_field_and_tie_groups(finishes: DataFrame, players: DataFrame) -> DataFrame:
    """Build field (``sign`` 1) and tie group (-1) membership rows for entries that have games."""

    def add_group_sizes(df: DataFrame, scan: ScanFn) -> DataFrame:
        order_cols = ["finishing_place", "name_key"]
        group_size = count(frame=UNBOUNDED_FRAME)
        ranked = scan(df, ["session_id"], order_cols, rank=count(), field=group_size)
        tie_keys = ["session_id", "finishing_place"]
        return scan(
            ranked,
            tie_keys,
            ["name_key"],
            tie=group_size,
            last_rank=max_aggregate("rank", UNBOUNDED_FRAME),
        )

    entries = tournament_entries(finishes, players)
    return (
        scan_groups(entries, ["session_id"], add_group_sizes, probe=finishes)
        .filter("field > tie")
        .selectExpr(
            "name_key",
            "session_id",
            """stack(2, 0, field, 1, field - last_rank, finishing_place, tie, -1, 0L)
               AS (tied_place, n_members, sign, wins)""",
        )
        .filter("n_members > 1")
    )
