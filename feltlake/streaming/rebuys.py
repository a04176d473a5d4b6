"""Streaming aggregations over the rebuy feed, whose rows can be duplicated or arrive weeks late.

Rows are deduplicated using streaming state. Sessions and seats are joined only when a micro-batch
is written, because a join inside a stateful stream cannot split a skewed key. For ``every``, see
:func:`feltlake.streaming.sink.start_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feltlake.functions.text import key
from feltlake.functions.times import floor_to_minutes
from feltlake.functions.values import sum_money
from feltlake.operators.play import get_named_seats
from feltlake.plans.parallel import union_by_name
from feltlake.plans.scratch import checkpoint
from feltlake.plans.skew import lookup_join
from feltlake.schemas import MONEY, MONEY_TOTAL, PLAYERS, REBUYS_FEED, SESSIONS, Table
from feltlake.sources.streams import stream_feed
from feltlake.sources.warehouse import Warehouse, read_tables, replace, upsert
from feltlake.streaming.sink import BatchProgress, start_stream

BURST_GAP_MINUTES = 10
_GAP_INTERVAL = f"INTERVAL {BURST_GAP_MINUTES} MINUTES"

REBUY_TOTALS = Table(
    "rebuy_totals",
    {
        "hour_start": "timestamp_ntz",
        "currency_key": "string",
        "n_rebuys": "bigint",
        "total_amount": MONEY_TOTAL,
        "max_amount": MONEY,
    },
    key=("hour_start", "currency_key"),
)

_SPAN_COLUMNS = {
    "first_time": "timestamp_ntz",
    "last_time": "timestamp_ntz",
    "n_rebuys": "bigint",
}

# Rebuys per seat and tumbling window (slot). The slot duration equals the burst gap, so all of a
# nickname's rebuys in one slot belong to the same burst.
REBUY_SLOTS = Table(
    "rebuy_slots",
    {
        "name_key": "string",
        "slot": "timestamp_ntz",
        "player_id": "bigint",
        **_SPAN_COLUMNS,
    },
    key=("name_key", "slot", "player_id"),
)

# A burst is superseded when a late rebuy moves its start earlier or merges it with the prior burst.
REBUY_BURSTS = Table(
    "rebuy_bursts",
    {
        "name_key": "string",
        **_SPAN_COLUMNS,
        "n_seats": "bigint",
        "superseded": "boolean",
    },
    key=("name_key", "first_time"),
)


def stream_rebuy_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain rebuy totals per hour and currency, updating past hours when late rows arrive.

    Rebuys are deduplicated by ID. A rebuy with no matching session has a null currency.
    """
    warehouse = Warehouse.at(spark, output_dir)
    (sessions_df,) = read_tables(spark, data_dir, SESSIONS)
    currencies_df = sessions_df.select(
        "session_id", key("currency").alias("currency_key")
    )
    group_keys = REBUY_TOTALS.key

    def write_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        session_totals_df = checkpoint(
            _aggregate_totals(batch_df, "hour_start", "session_id")
        )
        batch_totals_df = _aggregate_totals(
            session_totals_df.join(currencies_df, "session_id", "left"), *group_keys
        )
        is_first_batch = progress.keys().isdisjoint(warehouse.notes)
        if is_first_batch:
            change = replace(REBUY_TOTALS, batch_totals_df)
        else:
            existing_df = lookup_join(
                warehouse.read(REBUY_TOTALS),
                batch_totals_df,
                group_keys,
                "semi",
                match_nulls=True,
            )
            change = upsert(
                REBUY_TOTALS,
                _aggregate_totals(
                    union_by_name([batch_totals_df, existing_df]), *group_keys
                ),
            )
        warehouse.load("rebuy totals batch", [change], progress)

    rebuys_df = _stream_deduplicated_rebuys(spark, data_dir).select(
        floor_to_minutes("rebuy_time", 60).alias("hour_start"),
        "session_id",
        F.lit(1).alias("n_rebuys"),
        F.col("rebuy_amount").alias("total_amount"),
        F.col("rebuy_amount").alias("max_amount"),
    )
    start_stream(
        rebuys_df, warehouse, REBUY_TOTALS.name, write_batch, every
    ).awaitTermination()
    return warehouse.read(REBUY_TOTALS)


def stream_rebuy_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each nickname's rebuys, across all poker tables, into bursts by inactivity gap.

    Many rebuys within minutes indicate a player on tilt. Spark's session windows need a watermark
    to update in place, so the stream aggregates into tumbling windows (slots) instead. Each
    micro-batch then recomputes the bursts that its slots may have affected.
    """
    warehouse = Warehouse.at(spark, output_dir)
    names_df = get_named_seats(*read_tables(spark, data_dir, PLAYERS)).drop(
        "session_id"
    )

    def write_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        changed_slots_df = checkpoint(checkpoint(batch_df).join(names_df, "player_id"))
        bursts_df = _recompute_bursts(
            changed_slots_df,
            warehouse.read(REBUY_SLOTS),
            read_current_bursts(warehouse),
        )
        changes = [
            upsert(REBUY_SLOTS, changed_slots_df),
            upsert(REBUY_BURSTS, bursts_df),
        ]
        warehouse.load("rebuy bursts batch", changes, progress)

    slots_df = (
        _stream_deduplicated_rebuys(spark, data_dir)
        .groupBy(
            "player_id", floor_to_minutes("rebuy_time", BURST_GAP_MINUTES).alias("slot")
        )
        .agg(
            F.min("rebuy_time").alias("first_time"),
            F.max("rebuy_time").alias("last_time"),
            F.count("*").alias("n_rebuys"),
        )
    )
    start_stream(
        slots_df, warehouse, REBUY_BURSTS.name, write_batch, every
    ).awaitTermination()
    return read_current_bursts(warehouse)


def read_current_bursts(warehouse: Warehouse) -> DataFrame:
    """Read the bursts that have not been superseded."""
    return warehouse.read(REBUY_BURSTS).filter("NOT superseded").drop("superseded")


def _stream_deduplicated_rebuys(spark: SparkSession, data_dir: str) -> DataFrame:
    rebuys_df = stream_feed(spark, data_dir, REBUYS_FEED).filter(
        "rebuy_time IS NOT NULL"
    )
    return rebuys_df.dropDuplicates(["rebuy_id"])


def _aggregate_totals(partial_totals_df: DataFrame, *group_keys: str) -> DataFrame:
    return partial_totals_df.groupBy(*group_keys).agg(
        F.sum("n_rebuys").alias("n_rebuys"),
        sum_money("total_amount").alias("total_amount"),
        F.max("max_amount").alias("max_amount"),
    )


def _recompute_bursts(
    changed_slots_df: DataFrame, stored_slots_df: DataFrame, stored_bursts_df: DataFrame
) -> DataFrame:
    """Recompute each nickname's bursts from the earliest affected one, flagging superseded ones."""
    earliest_change_df = changed_slots_df.groupBy("name_key").agg(
        F.min("first_time").alias("earliest")
    )
    is_affected = f"earliest - last_time <= {_GAP_INTERVAL}"
    affected_bursts_df = lookup_join(
        stored_bursts_df, earliest_change_df, ["name_key"], "inner"
    ).filter(is_affected)
    lower_bounds_df = (
        union_by_name(
            df.select("name_key", "first_time")
            for df in (changed_slots_df, affected_bursts_df)
        )
        .groupBy("name_key")
        .agg(F.min("first_time").alias("since"))
    )
    unchanged_slots_df = (
        lookup_join(stored_slots_df, lower_bounds_df, ["name_key"], "inner")
        .filter("first_time >= since")
        .join(changed_slots_df, list(REBUY_SLOTS.key), "anti")
    )
    bursts_df = _sessionize_slots(
        union_by_name([changed_slots_df, unchanged_slots_df])
    ).withColumn("superseded", F.lit(False))
    superseded_df = affected_bursts_df.join(bursts_df, list(REBUY_BURSTS.key), "anti")
    return union_by_name(
        [bursts_df, superseded_df.withColumn("superseded", F.lit(True))]
    )


def _sessionize_slots(slots_df: DataFrame) -> DataFrame:
    # The window sees one row per time slot, so partitions stay small even for a skewed nickname.
    window = Window.partitionBy("name_key").orderBy("slot")
    is_within_gap = F.col("opens") - F.lag("closes").over(window) <= F.expr(
        _GAP_INTERVAL
    )
    burst_starts_df = (
        slots_df.groupBy("name_key", "slot")
        .agg(F.min("first_time").alias("opens"), F.max("last_time").alias("closes"))
        .withColumn("opens", F.when(~is_within_gap.eqNullSafe(True), F.col("opens")))
        .select("name_key", "slot", F.max("opens").over(window).alias("burst_start"))
    )
    return (
        lookup_join(slots_df, burst_starts_df, ["name_key", "slot"], "inner")
        .groupBy("name_key", F.col("burst_start").alias("first_time"))
        .agg(
            F.max("last_time").alias("last_time"),
            F.sum("n_rebuys").alias("n_rebuys"),
            F.count_distinct("player_id").alias("n_seats"),
        )
    )
