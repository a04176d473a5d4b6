"""Hand replay: per-action table state, per-hand stack history and a denormalized hand archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.defaults import TOURNAMENT_LAKE
from feltlake.functions.times import truncate_to_month
from feltlake.operators.play import (
    PLAY_ORDER,
    chips,
    get_session_hands,
    has_action_type,
    normalize_actions,
    get_cash_flows,
    net_result,
)
from feltlake.plans.ordered import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    ScanFn,
    count,
    max_aggregate,
    rank_descending,
    scan_groups,
    total,
)
from feltlake.plans.pairs import tiled_join
from feltlake.plans.skew import lookup_join
from feltlake.schemas import (
    ACTIONS,
    HANDS,
    MONEY,
    MONEY_TOTAL,
    PLAYERS,
    RESULTS,
    SESSIONS,
    Table,
)
from feltlake.sources.lake import read_core
from feltlake.sources.warehouse import Warehouse, read_tables, replace

_ACTION_SCHEMA = (
    f"struct<player_name:string,street:string,action_type:string,amount:{MONEY}>"
)
_RESULT_SCHEMA = (
    f"struct<player_name:string,hand_rank:string,is_winner:boolean,winnings:{MONEY}>"
)

HAND_ARCHIVE = Table(
    "hand_archive",
    {
        "hand_id": "bigint",
        "hand_number": "bigint",
        "pot_size": MONEY,
        "session_code": "string",
        "lake": "string",
        "start_month": "date",
        "actions": f"array<{_ACTION_SCHEMA}>",
        "results": f"array<{_RESULT_SCHEMA}>",
    },
    key=("hand_id",),
    folders={"lake": "lake", "start_month": "start_month"},
)


def table_state(hands: DataFrame, scan: ScanFn) -> DataFrame:
    """Add table state columns to the normalized actions of complete hands.

    ``step`` is the action's sequence number, ``pot_before`` is the pot before it, ``to_call`` is
    the amount needed to match the largest stake on the street, and ``players_left`` counts the
    players still in afterwards. Intended as a callback for
    :func:`feltlake.plans.ordered.scan_groups`.
    """
    is_fold = has_action_type("fold")
    live_chips = F.when(has_action_type("ante"), 0).otherwise(chips())
    state = scan(
        hands,
        ["hand_id", "player_id"],
        PLAY_ORDER,
        turn=count(),
        n_folds=count(is_fold),
    )
    state = scan(
        state,
        ["hand_id", "street", "player_id"],
        PLAY_ORDER,
        stake=total(live_chips, PRECEDING_FRAME),
    )
    # Stakes never decrease, so the current maximum is the largest stake after any prior action.
    top_stake = max_aggregate(F.col("stake") + live_chips, PRECEDING_FRAME)
    state = scan(state, ["hand_id", "street"], PLAY_ORDER, top_stake=top_stake)
    state = scan(
        state,
        ["hand_id"],
        PLAY_ORDER,
        step=count(),
        pot_before=total(chips(), PRECEDING_FRAME),
        n_players=count(F.col("turn") == 1, UNBOUNDED_FRAME),
        n_folded=count(is_fold & (F.col("n_folds") == 1)),
    )
    return state.selectExpr(
        "*",
        "coalesce(top_stake, 0) - stake AS to_call",
        "n_players - n_folded AS players_left",
    )


def hand_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pot size, amount to call and number of remaining players for every action.

    Antes count towards the pot but not towards a call. Null and negative amounts are treated as 0.
    """
    (actions,) = read_tables(spark, data_dir, ACTIONS)
    states = scan_groups(
        normalize_actions(actions).drop("name_key"), ["hand_id"], table_state
    )
    return states.selectExpr(
        "action_id",
        "hand_id",
        "int(step) AS step",
        f"CAST(pot_before AS {MONEY_TOTAL}) AS pot_before",
        f"CAST(pot_before + greatest(amount, 0) AS {MONEY_TOTAL}) AS pot_after",
        f"CAST(to_call AS {MONEY_TOTAL}) AS to_call",
        "int(players_left) AS players_left",
    )


def hand_archive_nested(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one record per hand with ordered actions and results, partitioned by lake and month.

    A replayer can then read a hand without joins. Each run overwrites the ``hand_archive`` table.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    core = read_core(warehouse)

    def collect_per_hand(
        df: DataFrame, output_col: str, order_cols: list[str], *fields: str
    ) -> DataFrame:
        entries = F.collect_list(
            F.struct(*order_cols, F.struct("player_name", *fields).alias("entry"))
        )
        return df.groupBy("hand_id").agg(
            F.sort_array(entries)["entry"].alias(output_col)
        )

    named_results = core.results.join(core.players, "player_id", "left")
    actions = collect_per_hand(
        core.actions, "actions", PLAY_ORDER, "street", "action_type", "amount"
    )
    results = collect_per_hand(
        named_results, "results", ["result_id"], "hand_rank", "is_winner", "winnings"
    )
    sessions = core.sessions.select(
        "session_id",
        "session_code",
        "lake",
        truncate_to_month("start_time").alias("start_month"),
    )
    records = (
        core.hands.join(sessions, "session_id", "left")
        .join(actions, "hand_id", "left")
        .join(results, "hand_id", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("actions", "results")}
        )
    )
    warehouse.load(
        "publish hands",
        [replace(HAND_ARCHIVE, records.hint("rebalance", *HAND_ARCHIVE.folders))],
    )
    # Empty and null lakes share a partition directory, so use session_code to tell them apart.
    lake = F.expr("IF(session_code IS NULL, NULL, coalesce(lake, ''))")
    return warehouse.read(HAND_ARCHIVE).withColumn("lake", lake)


def tournament_stack_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the stack size and rank of every tournament seat after each hand.

    Includes hands that the player sat out. Equal stacks share a ``chip_rank``.
    """
    sessions, players, hands, actions, results = read_tables(
        spark, data_dir, SESSIONS, PLAYERS, HANDS, ACTIONS, RESULTS
    )
    hand_order = ["unnumbered", "hand_number", "hand_id"]
    tournaments = sessions.filter(F.col("lake") == TOURNAMENT_LAKE).select("session_id")
    tournament_hands = get_session_hands(tournaments, hands).select(
        "session_id", *hand_order
    )
    seats = players.select("session_id", "player_id", "starting_chips")
    hand_counts, seat_counts = (
        df.groupBy("session_id").count() for df in (tournament_hands, seats)
    )
    group_sizes = hand_counts.join(seat_counts, "session_id").select(
        "session_id", (hand_counts["count"] * seat_counts["count"]).alias("group_rows")
    )
    cash_flows = lookup_join(
        get_cash_flows(actions, results),
        tournament_hands.select("hand_id"),
        ["hand_id"],
        "inner",
    )
    net_results = cash_flows.groupBy("hand_id", "player_id").agg(
        net_result().alias("net")
    )

    def compute_standings(df: DataFrame, scan: ScanFn) -> DataFrame:
        stacks = scan(
            df,
            ["session_id", "player_id"],
            hand_order,
            hand_seq=count(),
            gained=total("net"),
        ).withColumn(
            "stack_after", F.expr(f"CAST(starting_chips + gained AS {MONEY_TOTAL})")
        )
        partition_cols = ["session_id", "hand_id"]
        return rank_descending(
            stacks, scan, partition_cols, "stack_after", "player_id", "chip_rank"
        )

    hand_seats = tiled_join(tournament_hands, seats, ["session_id"]).join(
        net_results, ["hand_id", "player_id"], "left"
    )
    return scan_groups(
        hand_seats, ["session_id"], compute_standings, probe=group_sizes
    ).selectExpr(
        "hand_id",
        "player_id",
        "session_id",
        "int(hand_seq) AS hand_seq",
        "coalesce(net, 0) AS net",
        "stack_after",
        "int(chip_rank) AS chip_rank",
    )
