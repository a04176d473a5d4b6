"""Aggregate warehouse row counts and monetary totals per session code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feltlake.functions.values import sum_money
from feltlake.operators.novelty import session_key
from feltlake.plans.parallel import union_by_name
from feltlake.sources.lake import CoreTables

_COUNT_COLUMNS = (
    "n_sessions",
    "n_documents",
    "n_players",
    "n_hands",
    "n_actions",
    "n_results",
)
_AMOUNT_COLUMNS = ("total_pot", "total_amount", "total_winnings")


def session_totals(core: CoreTables, ledger: DataFrame | None = None) -> DataFrame:
    """Compute counts and totals per ``session_key``, excluding rows with an unknown session or hand.

    Metrics are rolled up from hand to session to session code, so rows are always aggregated before
    they are joined. ``n_documents`` counts the loaded documents in the ``ledger``, if given.
    """
    per_hand = _roll_up(
        "hand_id",
        "session_id",
        core.hands.selectExpr(
            "hand_id", "session_id", "1 AS n_hands", "pot_size AS total_pot"
        ),
        core.actions.selectExpr("hand_id", "1 AS n_actions", "amount AS total_amount"),
        core.results.selectExpr(
            "hand_id", "1 AS n_results", "winnings AS total_winnings"
        ),
    )
    seats = core.players.selectExpr("session_id", "1 AS n_players")
    per_session = _roll_up("session_id", None, per_hand.drop("hand_id"), seats)
    headers = core.sessions.select("session_id", session_key(), "lake")
    metrics = [
        headers.join(per_session, "session_id", "left").selectExpr(
            "*", "1 AS n_sessions", "0 AS n_documents"
        )
    ]
    if ledger is not None:
        metrics.append(
            ledger.filter("loaded").selectExpr("session_key", "1 AS n_documents")
        )
    return (
        union_by_name(metrics)
        .filter("session_key IS NOT NULL")
        .groupBy("session_key")
        .agg(
            F.min_by("lake", "session_id").alias("lake"),
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS),
            *(sum_money(name).alias(name) for name in _AMOUNT_COLUMNS),
        )
    )


def _roll_up(
    id_column: str, parent_column: str | None, *metrics: DataFrame
) -> DataFrame:
    df = union_by_name(metrics)
    return df.groupBy(id_column).agg(
        *(
            (F.max if name == parent_column else F.sum)(name).alias(name)
            for name in df.columns
            if name != id_column
        )
    )
