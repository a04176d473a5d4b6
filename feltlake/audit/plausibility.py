"""Plausibility audits for recorded play and monetary amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.functions.values import matching_labels, sum_money
from feltlake.operators.feeds import session_headers
from feltlake.operators.novelty import session_key
from feltlake.operators.play import (
    FORCED_BET_TYPES,
    PLAY_ORDER,
    VOLUNTARY_TYPES,
    has_action_type,
    normalize_actions,
    street_number,
)
from feltlake.plans.ordered import PRECEDING_FRAME, ScanFn, max_aggregate, scan_groups
from feltlake.plans.pairs import count_cooccurrences
from feltlake.plans.skew import first_per_key, lookup_join
from feltlake.schemas import (
    ACTIONS,
    FINISHES_FEED,
    HANDS,
    MONEY_TOTAL,
    PLAYERS,
    REBUYS_FEED,
    RESULTS,
    SESSIONS,
    TERMS_FEED,
)
from feltlake.sources.warehouse import read_tables


def pot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hands whose pot size does not reconcile with contributions or payouts.

    ``problem`` is the first match among ``no_pot``, ``pot_mismatch`` (action amounts do not sum to
    the pot), ``overpaid`` and ``unpaid``. A payout below the pot is valid: the remainder is rake.
    """
    hands, actions, results = read_tables(spark, data_dir, HANDS, ACTIONS, RESULTS)
    contributions = actions.groupBy("hand_id").agg(
        sum_money("amount").alias("contributed")
    )
    payouts = results.groupBy("hand_id").agg(sum_money("winnings").alias("paid"))
    return (
        hands.join(contributions, "hand_id", "left")
        .join(payouts, "hand_id", "left")
        .selectExpr(
            "hand_id",
            "pot_size",
            "contributed",
            "paid",
            """CASE WHEN pot_size IS NULL THEN 'no_pot'
                    WHEN contributed != pot_size THEN 'pot_mismatch'
                    WHEN paid > pot_size THEN 'overpaid'
                    WHEN paid <= 0 AND pot_size > 0 THEN 'unpaid' END AS problem""",
        )
        .filter("problem IS NOT NULL")
    )


def illegal_action_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actions that would break a hand replay, with one row per violated ``rule``.

    ``after_fold``: the player had already folded. ``unknown_street``: the street is not one of the
    four. ``street_backwards``: the street had already ended. ``bad_amount``: a wager without a
    positive amount, or a fold or check with a nonzero amount.
    """
    (actions,) = read_tables(spark, data_dir, ACTIONS)

    def add_prior_state(df: DataFrame, scan: ScanFn) -> DataFrame:
        with_max_stage = scan(
            df, ["hand_id"], PLAY_ORDER, reached=max_aggregate("stage", PRECEDING_FRAME)
        )
        return scan(
            with_max_stage,
            ["hand_id", "player_id"],
            PLAY_ORDER,
            folded=max_aggregate("folds", PRECEDING_FRAME),
        )

    amount = F.coalesce("amount", F.lit(0))
    action_flags = normalize_actions(actions).select(
        "hand_id",
        "player_id",
        *PLAY_ORDER,
        street_number().alias("stage"),
        has_action_type("fold").alias("folds"),
        F.when(has_action_type(*FORCED_BET_TYPES, *VOLUNTARY_TYPES), amount <= 0)
        .when(has_action_type("fold", "check"), amount != 0)
        .alias("bad_amount"),
    )
    violated_rules = matching_labels(
        after_fold=F.col("folded"),
        unknown_street=F.isnull("stage"),
        street_backwards=F.expr("stage < reached"),
        bad_amount=F.col("bad_amount"),
    )
    return (
        scan_groups(action_flags, ["hand_id"], add_prior_state)
        .filter("folded OR bad_amount OR stage IS NULL OR stage < reached")
        .select(
            "action_id", F.explode(violated_rules).alias("rule"), "hand_id", "player_id"
        )
    )


def shared_hand_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session pairs with overlapping hand numbers, which are double-counted in analytics.

    ``containment`` is the fraction of the smaller session's hands found in the other. ``same_code``
    indicates a duplicate session; otherwise the pair is two recordings of the same table.
    """
    hands, sessions = read_tables(spark, data_dir, HANDS, SESSIONS)
    hand_numbers = hands.filter("hand_number IS NOT NULL").select(
        "hand_number", "session_id"
    )
    session_hands = lookup_join(
        hand_numbers, sessions.select("session_id"), ["session_id"], "semi"
    ).distinct()
    session_stats = (
        session_hands.groupBy("session_id")
        .agg(F.count("*").alias("n_hands"))
        .join(sessions.select("session_id", session_key()), "session_id")
    )
    pairs = (
        count_cooccurrences(session_hands, "hand_number", probe=hand_numbers)
        .groupBy(
            F.col("a.session_id").alias("session_a"),
            F.col("b.session_id").alias("session_b"),
        )
        .agg(F.sum("n_groups").alias("n_shared"))
    )
    for side in "ab":
        side_stats = session_stats.toDF(
            f"session_{side}", f"n_hands_{side}", f"code_{side}"
        )
        pairs = lookup_join(pairs, side_stats, [f"session_{side}"], "inner")
    return pairs.selectExpr(
        "session_a",
        "session_b",
        "n_shared",
        "n_hands_a",
        "n_hands_b",
        "n_shared / least(n_hands_a, n_hands_b) AS containment",
        "(code_a = code_b) IS TRUE AS same_code",
    )


def prize_pool_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each tournament's finishes against its prize pool and field size.

    Only each player's first reported finish is used. A place is invalid if it is null, out of range
    or assigned to more than one player.
    """
    terms, finishes = read_tables(spark, data_dir, TERMS_FEED, FINISHES_FEED)
    headers = session_headers(terms, "tournament", "buy_in", "total_players")
    entrant_keys = ["session_id", "player_id"]
    places = (
        first_per_key(finishes.dropna(subset=entrant_keys), entrant_keys, ["result_id"])
        .groupBy("session_id", F.col("finishing_place").alias("place"))
        .agg(F.count("*").alias("n"), F.sum("payout").alias("payout"))
    )
    invalid_place_sql = "n > 1 OR place IS NULL OR place < 1 OR place > total_players"
    totals = (
        lookup_join(places, headers, ["session_id"], "inner")
        .groupBy("session_id")
        .agg(
            F.sum("n").alias("n"),
            F.sum("payout").alias("payout"),
            F.expr(f"sum(n) FILTER (WHERE {invalid_place_sql}) AS n_impossible"),
        )
    )
    return headers.join(totals, "session_id", "left").selectExpr(
        "session_id",
        "coalesce(n, 0) AS n_finishes",
        f"CAST(buy_in * total_players AS {MONEY_TOTAL}) AS prize_pool",
        f"CAST(coalesce(payout, 0) AS {MONEY_TOTAL}) AS paid",
        "(paid > prize_pool) IS TRUE AS overpaid",
        "coalesce(n_impossible, 0) AS n_bad_places",
    )


def rebuy_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rebuys with no amount, over the table limit, outside the session or by unseated players.

    Returns one row per rebuy and violated ``rule``. A null limit or timestamp is not a violation.
    """
    rebuys, terms, sessions, players = read_tables(
        spark, data_dir, REBUYS_FEED, TERMS_FEED, SESSIONS, PLAYERS
    )
    session_limits = sessions.select("session_id", "start_time", "end_time").join(
        session_headers(terms, "cash", "max_buy_in"), "session_id", "left"
    )
    seats = players.selectExpr("player_id", "session_id AS seated_in")
    violated_rules = matching_labels(
        no_amount=F.expr("coalesce(rebuy_amount, 0) <= 0"),
        over_limit=F.expr("rebuy_amount > max_buy_in"),
        before_start=F.expr("rebuy_time < start_time"),
        after_end=F.expr("rebuy_time > end_time"),
        not_seated=F.expr("seated_in IS DISTINCT FROM session_id"),
    )
    rebuys_with_limits = lookup_join(
        rebuys.distinct(), session_limits, ["session_id"], "inner"
    )
    return rebuys_with_limits.join(seats, "player_id", "left").select(
        "rebuy_id", F.explode(violated_rules).alias("rule"), "session_id"
    )
