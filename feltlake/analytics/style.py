"""Playing style metrics: standard poker tracker statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feltlake.functions.text import key
from feltlake.operators.play import (
    AGGRESSIVE_TYPES,
    PLAY_ORDER,
    STREETS,
    TIME_ORDER,
    VOLUNTARY_TYPES,
    resolve_name_keys,
    filter_decisions,
    get_session_hands,
    has_action_type,
    normalize_actions,
    net_result,
    street_number,
)
from feltlake.plans.ordered import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    ScanFn,
    count,
    max_aggregate,
    add_running_aggregates,
    scan_groups,
)
from feltlake.plans.parallel import once, union_by_name
from feltlake.schemas import ACTIONS, HANDS, PLAYERS, RESULTS, SESSIONS
from feltlake.sources.warehouse import read_tables

_WINDOWS_PER_BLOCK = 100


def preflop_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute preflop VPIP, PFR and 3-bet rate per nickname.

    ``vpip`` is the fraction of hands in which the player voluntarily put in chips, and ``pfr`` the
    fraction in which they raised. ``three_bet_rate`` is their raise rate facing exactly one raise.
    """
    (actions,) = read_tables(spark, data_dir, ACTIONS)
    preflop = normalize_actions(actions).filter("street = 'preflop'")
    is_raise = has_action_type("raise")
    with_raise_counts = add_running_aggregates(
        preflop.select("hand_id", "name_key", "action_type", *PLAY_ORDER),
        ["hand_id"],
        PLAY_ORDER,
        raises_before=count(is_raise, PRECEDING_FRAME),
    )
    can_three_bet = (F.col("raises_before") == 1) & has_action_type(
        "fold", "call", "raise"
    )
    events = {
        "n_voluntary": has_action_type(*VOLUNTARY_TYPES),
        "n_raised": is_raise,
        "n_three_bet_chances": can_three_bet,
        "n_three_bets": can_three_bet & is_raise,
    }
    return (
        with_raise_counts.filter("name_key IS NOT NULL")
        .groupBy("hand_id", "name_key")
        .agg(*(F.max(event).alias(name) for name, event in events.items()))
        .groupBy("name_key")
        .agg(
            F.count("*").alias("n_hands"),
            *(F.count_if(name).alias(name) for name in events),
        )
        .selectExpr(
            "*",
            "n_voluntary / n_hands AS vpip",
            "n_raised / n_hands AS pfr",
            "try_divide(n_three_bets, n_three_bet_chances) AS three_bet_rate",
        )
    )


def continuation_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flop continuation bet rate and count of uncontested bets per nickname.

    The last preflop raiser has an opportunity if nobody has bet the flop before their turn. Only
    first and last actions matter, so two aggregations replace an ordered scan of each hand.
    """
    (actions,) = read_tables(spark, data_dir, ACTIONS)
    is_flop = F.col("street") == "flop"
    is_preflop_raise = (F.col("street") == "preflop") & has_action_type("raise")

    def action_order_when(condition: Column) -> Column:
        return F.when(
            condition, F.struct(*PLAY_ORDER, has_action_type("bet").alias("is_bet"))
        )

    per_player = (
        normalize_actions(actions)
        .filter(is_flop | is_preflop_raise)
        .groupBy("hand_id", "name_key")
        .agg(
            F.max(action_order_when(is_preflop_raise)).alias("last_raise"),
            F.min(action_order_when(is_flop)).alias("first_move"),
            F.min(
                action_order_when(is_flop & has_action_type(*AGGRESSIVE_TYPES))
            ).alias("first_bet"),
            F.max(action_order_when(is_flop & has_action_type("call", "raise"))).alias(
                "last_answer"
            ),
        )
    )
    per_hand = per_player.groupBy("hand_id").agg(
        F.max_by(F.struct("name_key", "first_move"), "last_raise").alias("aggressor"),
        F.min("first_bet").alias("first_bet"),
        F.max("last_answer").alias("last_answer"),
    )
    return (
        per_hand.select("aggressor.*", "first_bet", "last_answer")
        .filter(
            "name_key IS NOT NULL AND first_move <= coalesce(first_bet, first_move)"
        )
        .groupBy("name_key")
        .agg(
            F.count("*").alias("n_chances"),
            F.count_if("first_move.is_bet").alias("n_bets"),
            F.expr(
                "count_if(first_move.is_bet AND (last_answer > first_move) IS NOT TRUE)"
            ).alias("n_unanswered"),
        )
        .selectExpr("*", "n_bets / n_chances AS bet_rate")
    )


def showdown_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flop-to-showdown rate and showdown win rate per nickname.

    A player reached showdown if their result has a hand rank.
    """
    actions, results, players = read_tables(spark, data_dir, ACTIONS, RESULTS, PLAYERS)
    player_flags = union_by_name(
        [
            normalize_actions(actions)
            .filter(street_number() > 0)
            .selectExpr("hand_id", "player_id", "true AS played_on"),
            results.select(
                "hand_id", "player_id", "is_winner", _reached_showdown().alias("showed")
            ),
        ]
    )
    return (
        resolve_name_keys(player_flags, players)
        .groupBy("hand_id", "name_key")
        .agg(
            *(F.max(flag).alias(flag) for flag in ("played_on", "showed", "is_winner"))
        )
        .filter("played_on OR showed")
        .groupBy("name_key")
        .agg(
            F.count("*").alias("n_flops"),
            F.count_if("showed").alias("n_showdowns"),
            F.expr("count_if(showed AND is_winner) AS n_showdowns_won"),
        )
        .selectExpr(
            "*",
            "n_showdowns / n_flops AS showdown_rate",
            "try_divide(n_showdowns_won, n_showdowns) AS win_rate",
        )
    )


def position_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean net profit, in big blinds per hand, by table size and position.

    Position is the order of each player's first action, excluding antes. The blinds act first, so
    position 1 is the small blind and the last is the button.
    """
    actions, results = read_tables(spark, data_dir, ACTIONS, RESULTS)
    events = union_by_name(
        [
            normalize_actions(actions).select(
                "hand_id",
                "player_id",
                "amount",
                F.when(~has_action_type("ante"), F.struct(*PLAY_ORDER)).alias("moment"),
                F.when(has_action_type("big_blind"), F.col("amount")).alias("blind"),
            ),
            results.select("hand_id", "player_id", "winnings"),
        ]
    )
    per_player = events.groupBy("hand_id", "player_id").agg(
        F.min("moment").alias("first_move"),
        F.max("blind").alias("blind"),
        net_result().alias("net"),
    )
    has_acted = F.col("first_move").isNotNull()

    def assign_positions(df: DataFrame, scan: ScanFn) -> DataFrame:
        return scan(
            df,
            ["hand_id"],
            ["first_move", "player_id"],
            position=count(has_acted),
            n_players=count(has_acted, UNBOUNDED_FRAME),
            big_blind=max_aggregate("blind", UNBOUNDED_FRAME),
        )

    return (
        scan_groups(per_player, ["hand_id"], assign_positions, probe=events)
        .filter(has_acted & (F.col("big_blind") > 0))
        .groupBy(
            F.expr("int(n_players) AS n_players"), F.expr("int(position) AS position")
        )
        .agg(
            F.count("*").alias("n_hands"),
            F.expr("count_if(net > 0) AS n_ahead"),
            F.expr("avg(double(net) / double(big_blind)) AS mean_net_bb"),
        )
    )


def rolling_looseness(
    spark: SparkSession, data_dir: str, window: int = 100
) -> DataFrame:
    """Compute each nickname's rolling VPIP over the last ``window`` hands, and lifetime VPIP.

    Returns one row per nickname and hand, numbered in play order. Divergence between the two rates
    indicates a change in playing style.
    """
    actions, hands, sessions = read_tables(spark, data_dir, ACTIONS, HANDS, SESSIONS)
    normalized_actions = normalize_actions(actions)
    hand_times = get_session_hands(
        sessions.filter("start_time IS NOT NULL"), hands
    ).select(*TIME_ORDER)
    is_vpip = F.col("street").eqNullSafe("preflop") & has_action_type(*VOLUNTARY_TYPES)
    player_hands = (
        normalized_actions.filter("name_key IS NOT NULL")
        .groupBy("hand_id", "name_key")
        .agg(F.max(is_vpip).alias("entered"))
        .join(hand_times, "hand_id")
    )

    def add_running_counts(df: DataFrame, scan: ScanFn) -> DataFrame:
        vpip_count = count(F.col("entered"))
        return scan(df, ["name_key"], TIME_ORDER, hand_seq=count(), so_far=vpip_count)

    running_counts = scan_groups(
        player_hands, ["name_key"], add_running_counts, probe=normalized_actions
    )
    # Avoid a window partition over a player's entire history: split the hands into blocks and
    # replicate the last `window` hands of each block into the next for the lag.
    block_size = window * _WINDOWS_PER_BLOCK
    block_id_sql = f"hand_seq div {block_size:d}"
    blocks = running_counts.selectExpr(
        "name_key",
        "hand_id",
        "hand_seq",
        "entered",
        "so_far",
        f"explode(sequence({block_id_sql}, (hand_seq + {window:d}) div {block_size:d})) AS block",
    )
    block_window = Window.partitionBy("name_key", "block").orderBy("hand_seq")
    return (
        blocks.withColumn(
            "before_window", F.lag("so_far", window, 0).over(block_window)
        )
        .filter(f"block = {block_id_sql}")
        .selectExpr(
            "name_key",
            "hand_id",
            "hand_seq",
            "entered",
            f"(so_far - before_window) / least(hand_seq, {window:d}) AS recent_rate",
            "so_far / hand_seq AS lifetime_rate",
        )
    )


def betting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each way through a hand, such as ``preflop:call flop:check-raise``, and its wins."""
    actions, results = read_tables(spark, data_dir, ACTIONS, RESULTS)
    action_struct = F.struct(*PLAY_ORDER, street_number().alias("stage"), "action_type")
    per_player = (
        union_by_name(
            [
                filter_decisions(actions).select(
                    "hand_id", "player_id", action_struct.alias("move")
                ),
                results.filter("is_winner").select("hand_id", "player_id", "is_winner"),
            ]
        )
        .groupBy("hand_id", "player_id")
        .agg(F.collect_list("move").alias("moves"), F.max("is_winner").alias("won"))
        .filter("size(moves) > 0")
    )

    def format_street_actions(street_index: int) -> Column:
        action_types = F.filter("moves", lambda m: m["stage"] == street_index)[
            "action_type"
        ]
        return F.nullif(
            F.concat(
                F.lit(f"{STREETS[street_index]}:"), F.array_join(action_types, "-")
            ),
            F.lit(f"{STREETS[street_index]}:"),
        )

    return (
        per_player.withColumn("moves", once(F.sort_array("moves")))
        .select(
            F.concat_ws(" ", *map(format_street_actions, range(len(STREETS)))).alias(
                "line"
            ),
            "won",
        )
        .groupBy("line")
        .agg(F.count("*").alias("n_times"), F.count_if("won").alias("n_won"))
        .selectExpr("*", "n_won / n_times AS win_rate")
    )


def street_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many hands reach each street and the showdown, by game and table size.

    A hand that reached a stage counts toward all earlier ones, even if all-in players did not act.
    """
    sessions, hands, actions, results = read_tables(
        spark, data_dir, SESSIONS, HANDS, ACTIONS, RESULTS
    )
    stage_cols = ["n_hands", "n_flop", "n_turn", "n_river", "n_showdown"]
    max_stages = (
        union_by_name(
            [
                normalize_actions(actions).select(
                    "hand_id", street_number().alias("stage")
                ),
                results.filter(_reached_showdown()).selectExpr(
                    "hand_id", f"{len(STREETS)} AS stage"
                ),
            ]
        )
        .groupBy("hand_id")
        .agg(F.max("stage").alias("stage"))
    )
    games = sessions.select(
        "session_id", key("game_format").alias("game_key"), "max_players"
    )
    return (
        hands.join(games, "session_id")
        .join(max_stages, "hand_id", "left")
        .groupBy("game_key", "max_players")
        .agg(
            *(
                F.expr(f"count_if(coalesce(stage, 0) >= {stage}) AS {name}")
                for stage, name in enumerate(stage_cols)
            )
        )
    )


def _reached_showdown() -> Column:
    return key("hand_rank").isNotNull()
