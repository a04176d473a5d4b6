"""Cash-game profit and loss reports. Amounts are never summed across currencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feltlake.functions.times import truncate_to_month
from feltlake.functions.values import sum_money
from feltlake.operators.play import (
    TIME_ORDER,
    resolve_name_keys,
    cash_sessions,
    compute_hand_net_results,
    get_session_hands,
)
from feltlake.plans.ordered import (
    ScanFn,
    count,
    max_aggregate,
    rank_descending,
    scan_groups,
    total,
)
from feltlake.plans.scratch import checkpoint, spill
from feltlake.schemas import (
    ACTIONS,
    HANDS,
    MONEY,
    MONEY_TOTAL,
    PLAYERS,
    RESULTS,
    SESSIONS,
)
from feltlake.sources.warehouse import Warehouse, read_tables

# Small and big blind, as in 0.05/0.10.
_BLIND_PATTERN = r"[0-9]{1,16}(?:\.[0-9]{1,2})?"
_STAKES_PATTERN = rf"\A{_BLIND_PATTERN}/({_BLIND_PATTERN})\z"


def compute_cash_net_winnings(
    warehouse: Warehouse, condition: str, *columns: str
) -> DataFrame:
    """Compute net winnings per nickname and hand for cash sessions matching ``condition``.

    ``condition`` and ``columns`` may use ``currency_key``, ``big_blind`` and any session or hand
    column. See :func:`feltlake.operators.play.compute_hand_net_results` for details.
    """
    big_blind = F.regexp_extract("stakes", _STAKES_PATTERN, 1).try_cast(MONEY)
    sessions = cash_sessions(warehouse.read(SESSIONS)).withColumn(
        "big_blind", big_blind
    )
    hands = get_session_hands(sessions.filter(condition), warehouse.read(HANDS))
    return compute_hand_net_results(
        hands.select(*dict.fromkeys(["hand_id", *columns])),
        *(warehouse.read(table) for table in (ACTIONS, RESULTS, PLAYERS)),
    )


def cash_profit_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all nicknames by their cash-game profit in each currency; ties share a rank."""
    warehouse = Warehouse(spark, data_dir)
    net_results = compute_cash_net_winnings(
        warehouse, "currency_key IS NOT NULL", "currency_key", "session_id"
    )
    profits = checkpoint(
        net_results.groupBy("currency_key", "name_key").agg(
            F.count_distinct("session_id").alias("n_sessions"),
            F.count("*").alias("n_hands"),
            sum_money("wagered").alias("wagered"),
            sum_money("won").alias("won"),
            (sum_money("won") - sum_money("wagered")).cast(MONEY_TOTAL).alias("net"),
        )
    )
    partition_cols = ["currency_key"]
    return scan_groups(
        profits,
        partition_cols,
        lambda df, scan: rank_descending(
            df, scan, partition_cols, "net", "name_key", "profit_rank"
        ),
    )


def win_rate_by_stakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rate and standard deviation by nickname and stake, in big blinds per 100 hands.

    Using big blinds makes currencies comparable. Sessions with unparseable stakes are excluded.
    """
    return (
        compute_cash_net_winnings(
            Warehouse(spark, data_dir), "big_blind > 0", "big_blind"
        )
        .groupBy("name_key", "big_blind")
        .agg(
            F.count("*").alias("n_hands"),
            F.expr(
                "100 * double(sum(net)) / double(big_blind) / count(*) AS bb_per_100"
            ),
            F.expr(
                "10 * stddev_samp(double(net) / double(big_blind)) AS stddev_per_100"
            ),
        )
    )


def bankroll_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak and maximum drawdown of each nickname's running cash balance.

    The balance starts at 0 in each currency. ``max_drawdown`` is the largest decline from a prior
    peak, i.e. the bankroll the player needed, and ``trough_hand_id`` is the hand where it ended.
    """
    account_cols = ["name_key", "currency_key"]
    net_results = compute_cash_net_winnings(
        Warehouse(spark, data_dir),
        "currency_key IS NOT NULL AND start_time IS NOT NULL",
        "currency_key",
        *TIME_ORDER,
    )

    def add_balance_and_peak(hands: DataFrame, scan: ScanFn) -> DataFrame:
        balances = scan(
            hands, account_cols, TIME_ORDER, hand_seq=count(), balance=total("net")
        )
        peak = max_aggregate(F.greatest("balance", F.lit(0)))
        return scan(balances, account_cols, TIME_ORDER, peak=peak)

    drawdown_sort_key = "struct(peak - balance AS fall, -hand_seq AS earliest, hand_id)"
    return (
        scan_groups(
            checkpoint(net_results.select(*account_cols, *TIME_ORDER, "net")),
            account_cols,
            add_balance_and_peak,
        )
        .groupBy(account_cols)
        .agg(
            F.count("*").alias("n_hands"),
            sum_money("net").alias("final_balance"),
            F.max("peak").cast(MONEY_TOTAL).alias("peak_balance"),
            F.expr(f"max({drawdown_sort_key}) AS trough"),
        )
        .selectExpr(
            "* EXCEPT (trough)",
            f"CAST(trough.fall AS {MONEY_TOTAL}) AS max_drawdown",
            "IF(trough.fall > 0, trough.hand_id, NULL) AS trough_hand_id",
        )
    )


def biggest_pots(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """List the ``n`` largest cash pots per currency and month, with their winners."""
    sessions, hands, results, players = read_tables(
        spark, data_dir, SESSIONS, HANDS, RESULTS, PLAYERS
    )
    partition_cols = ["currency_key", "start_month"]
    sessions_with_month = cash_sessions(sessions).withColumn(
        "start_month", truncate_to_month("start_time")
    )
    pots = hands.filter("pot_size IS NOT NULL").join(
        sessions_with_month.dropna(subset=partition_cols), "session_id"
    )
    # Each task emits only its local top n, so a full month is never shuffled to one partition.
    rank_window = Window.partitionBy(partition_cols).orderBy(
        F.desc("pot_size"), "hand_id"
    )
    top_pots = spill(
        pots.select(
            *partition_cols,
            F.row_number().over(rank_window).alias("position"),
            "hand_id",
            "pot_size",
        ).filter(F.col("position") <= n)
    )
    winners = (
        resolve_name_keys(
            results.filter("is_winner").join(top_pots, "hand_id", "semi"), players
        )
        .groupBy("hand_id")
        .agg(F.sort_array(F.collect_set("name_key")).alias("winners"))
    )
    return top_pots.join(winners, "hand_id", "left").select(
        *top_pots.columns, F.coalesce("winners", F.array()).alias("winners")
    )
