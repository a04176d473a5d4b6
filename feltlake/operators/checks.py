"""Integrity checks, summary metrics and validation log queries for the warehouse and the lake.

Each check returns the violating rows, with the id as the first column. Checks are independent: an
orphaned row still counts as a child or a player in the other checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feltlake.operators.novelty import session_key
from feltlake.plans.parallel import union_by_name
from feltlake.sources.lake import CoreTables


def sessions_without_hands(sessions: DataFrame, hands: DataFrame) -> DataFrame:
    """Return sessions that no hand references."""
    return _find_parents_without_children(
        sessions.select("session_id", "session_code"), hands, "session_id"
    )


def hands_without_actions(hands: DataFrame, actions: DataFrame) -> DataFrame:
    """Return hands that no action references."""
    return _find_parents_without_children(
        hands.select("hand_id", "hand_number"), actions, "hand_id"
    )


def hands_without_results(hands: DataFrame, results: DataFrame) -> DataFrame:
    """Return hands that no result references."""
    return _find_parents_without_children(
        hands.select("hand_id", "hand_number"), results, "hand_id"
    )


def multiple_winners(hands: DataFrame, results: DataFrame) -> DataFrame:
    """Return known hands with two or more winning results, including split pots."""
    winner_counts = (
        results.filter("is_winner")
        .groupBy("hand_id")
        .agg(F.count("*").alias("winners"))
    )
    return winner_counts.filter("winners > 1").join(hands.select("hand_id"), "hand_id")


def actions_missing_player(actions: DataFrame, players: DataFrame) -> DataFrame:
    """Return actions whose ``player_id`` has no match in ``players``."""
    return actions.join(players, "player_id", "anti").select("action_id", "hand_id")


def results_missing_player(results: DataFrame, players: DataFrame) -> DataFrame:
    """Return results whose ``player_id`` has no match in ``players``."""
    return results.join(players, "player_id", "anti").select("result_id", "hand_id")


def players_without_global(players: DataFrame, global_players: DataFrame) -> DataFrame:
    """Return players whose ``global_player_id`` is null or has no match in ``global_players``."""
    unmatched = players.join(global_players, "global_player_id", "anti")
    return unmatched.select("player_id", "player_name")


def duplicate_session_codes(sessions: DataFrame) -> DataFrame:
    """Return normalized session codes shared by more than one session."""
    counts = sessions.groupBy(session_key()).agg(F.count("*").alias("copies"))
    return counts.filter("session_key IS NOT NULL AND copies > 1")


def duplicate_file_hashes(lake: DataFrame) -> DataFrame:
    """Return file hashes that occur more than once within a lake."""
    counts = lake.groupBy("lake", "sha256_hash").agg(F.count("*").alias("copies"))
    return counts.filter("copies > 1")


def find_violations(core: CoreTables, lake: DataFrame) -> dict[str, DataFrame]:
    """Return the violating rows for each of the nine checks, keyed by check name."""
    return {
        **_find_core_violations(core, core),
        "DuplicateSessionCodes": duplicate_session_codes(core.sessions),
        "DuplicateFileHashes": duplicate_file_hashes(lake),
    }


def table_counts(core: CoreTables) -> DataFrame:
    """Return the row count of each core table as ``position``, ``metric`` and ``value``."""
    # The keys are the table names used in reports.
    tables = {
        "Sessions": core.sessions,
        "Players": core.players,
        "Hands": core.hands,
        "Actions": core.actions,
        "Results": core.results,
        "GlobalPlayers": core.global_players,
    }
    return union_by_name(
        df.selectExpr(
            f"{position} AS position", f"'{name}' AS metric", "count(*) AS value"
        )
        for position, (name, df) in enumerate(tables.items(), 1)
    )


def anomaly_summary(core: CoreTables) -> DataFrame:
    """Count violations per core check as ``position``, ``metric`` and ``value``, including zeros."""
    return _sum_metrics(_partial_metrics(core, core))


def update_anomaly_summary(
    previous_summary: DataFrame, core: CoreTables, batch: CoreTables
) -> DataFrame:
    """Incrementally update an :func:`anomaly_summary` with the ``batch`` of rows shredded since.

    The shredder appends complete hands with new ids, so check results for existing hands and seats
    do not change, and existing actions and results need not be read. The count of sessions without
    hands is adjusted by a delta. Ids increase over time, so lookups skip the files of older sessions.
    """
    bound_exprs = ("min(session_id)", "min(hand_id)", "max(hand_id)")
    min_session_id, min_hand_id, max_hand_id = batch.hands.selectExpr(
        *bound_exprs
    ).first()
    is_recent = F.col("session_id") >= min_session_id
    existing_hands = core.hands.filter(
        is_recent & ~F.col("hand_id").between(min_hand_id, max_hand_id)
    )
    newly_populated = _find_parents_without_children(
        batch.hands.select("session_id").distinct(), existing_hands, "session_id"
    )
    deltas = [
        batch.sessions.selectExpr("'SessionsWithNoHands' AS metric", "1 AS value"),
        newly_populated.selectExpr("'SessionsWithNoHands' AS metric", "-1 AS value"),
    ]
    recent_core = core._replace(
        sessions=core.sessions.limit(0), players=core.players.filter(is_recent)
    )
    return _sum_metrics(
        [*_partial_metrics(recent_core, batch), *deltas, previous_summary]
    )


def sample_violations(core: CoreTables, n: int) -> DataFrame:
    """Return the ``n`` lowest violating ids per core check as ``metric`` and ``sample_data``."""
    sample_sql = (
        "nullif(array_join(sort_array(collect_list(id)), ','), '') AS sample_data"
    )
    return union_by_name(
        df.select(df[0].alias("id"))
        .orderBy("id")
        .limit(n)
        .selectExpr(f"'{name}' AS metric", sample_sql)
        for name, df in _find_core_violations(core, core).items()
    )


def recent_validation_log(log: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most recent log entries with a 1-based ``position``."""
    sort_keys = [-F.unix_micros("log_time"), "run_id", "check_name", "log_id"]
    entry = F.struct(
        F.struct(*sort_keys).alias("order"), F.struct(*log.columns).alias("entry")
    )
    latest = (
        log.orderBy(*sort_keys)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return latest.select(F.posexplode("entries.entry")).selectExpr(
        "pos + 1 AS position", "col.*"
    )


def _find_core_violations(core: CoreTables, batch: CoreTables) -> dict[str, DataFrame]:
    # The keys are the check names used in reports and logs.
    return {
        "SessionsWithNoHands": sessions_without_hands(core.sessions, core.hands),
        "HandsWithNoActions": hands_without_actions(batch.hands, batch.actions),
        "HandsWithNoResults": hands_without_results(batch.hands, batch.results),
        "MultipleWinners": multiple_winners(batch.hands, batch.results),
        "ActionsMissingPlayer": actions_missing_player(batch.actions, core.players),
        "ResultsMissingPlayer": results_missing_player(batch.results, core.players),
        "PlayersWithoutGlobal": players_without_global(
            batch.players, core.global_players
        ),
    }


def _partial_metrics(core: CoreTables, batch: CoreTables) -> list[DataFrame]:
    """Return partial ``metric``/``value`` counts, plus a zero row per check with its ``position``."""

    def count_orphans_by_player(df: DataFrame) -> DataFrame:
        player_counts = df.groupBy("player_id").agg(F.count("*").alias("value"))
        return player_counts.join(core.players, "player_id", "anti")

    violations = _find_core_violations(core, batch)
    partial_counts = {
        name: df.selectExpr("1 AS value") for name, df in violations.items()
    }
    # Pre-aggregate the two largest tables by player to avoid joining every row.
    partial_counts["ActionsMissingPlayer"] = count_orphans_by_player(batch.actions)
    partial_counts["ResultsMissingPlayer"] = count_orphans_by_player(batch.results)
    zero_rows_sql = ", ".join(
        f"({position}, '{name}', 0)" for position, name in enumerate(partial_counts, 1)
    )
    return [
        core.sessions.sparkSession.sql(
            f"VALUES {zero_rows_sql} AS checks(position, metric, value)"
        ),
        *(
            df.selectExpr(f"'{name}' AS metric", "value")
            for name, df in partial_counts.items()
        ),
    ]


def _sum_metrics(partial_counts: list[DataFrame]) -> DataFrame:
    return (
        union_by_name(partial_counts)
        .groupBy("metric")
        .agg(F.max("position").alias("position"), F.sum("value").alias("value"))
        .select("position", "metric", "value")
    )


def _find_parents_without_children(
    parents: DataFrame, children: DataFrame, join_key: str
) -> DataFrame:
    return parents.join(children.select(join_key).distinct(), join_key, "anti")
