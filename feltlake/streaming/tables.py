"""Streaming aggregations over documents, hands, actions and results.

No watermark is used, so late rows are never dropped and arrival order does not matter. Map-side
partial aggregation means that a skewed nickname shuffles only one row per task. For ``every``, see
:func:`feltlake.streaming.sink.start_stream`.

The streams consume rows that upload and shred jobs append to the warehouse in ``data_dir``. If a
repair or rebuild rewrites its tables, restart the streams with a new ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.functions.session_xml import Projection
from feltlake.functions.text import key
from feltlake.operators.documents import parse_documents
from feltlake.operators.elements import player_name_keys
from feltlake.operators.play import AGGRESSIVE_TYPES, filter_decisions, has_action_type
from feltlake.plans.parallel import union_by_name
from feltlake.schemas import ACTIONS, HANDS, LAKE, RESULTS, Table
from feltlake.sources.streams import stream_table
from feltlake.sources.warehouse import Warehouse
from feltlake.streaming.sink import bookmarks, upsert_stream

PLAYER_IDENTITIES = Table(
    "player_identities",
    {
        "name_key": "string",
        "player_name": "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "n_documents": "bigint",
    },
    key=("name_key",),
)

HAND_STATUS = Table(
    "hand_status",
    {
        "hand_id": "bigint",
        "session_id": "bigint",
        "n_actions": "bigint",
        "n_results": "bigint",
        "n_winners": "bigint",
        "status": "string",
    },
    key=("hand_id",),
)

PLAYER_AGGRESSION = Table(
    "player_aggression",
    {
        "name_key": "string",
        "street": "string",
        "n_folds": "bigint",
        "n_checks": "bigint",
        "n_calls": "bigint",
        "n_aggressive": "bigint",
        "aggression": "double",
    },
    key=("name_key", "street"),
)


def stream_global_players(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain one identity per nickname, with its earliest spelling, as documents are staged."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.at(spark, output_dir)
    columns = ["doc_id", "file_name", "xml_content", "upload_time"]
    staged_df = stream_table(
        source, LAKE, columns, bookmarks(target, PLAYER_IDENTITIES.name)
    )
    documents_df = parse_documents(staged_df, Projection(players=True)).filter(
        "loadable"
    )
    player_names_df = documents_df.select(
        "doc_id",
        "upload_time",
        "players.name",
        F.explode(player_name_keys()).alias("name_key"),
    )
    raw_name = F.get(F.filter("name", lambda name: key(name) == F.col("name_key")), 0)
    identities_df = player_names_df.groupBy("name_key").agg(
        F.min_by(raw_name, F.struct("upload_time", "doc_id")).alias("player_name"),
        F.min("upload_time").alias("first_seen"),
        F.max("upload_time").alias("last_seen"),
        F.count("*").alias("n_documents"),
    )
    return upsert_stream(identities_df, target, PLAYER_IDENTITIES, every)


def stream_hand_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each hand's status as its header, actions and results arrive on separate streams.

    The streams are unioned and aggregated rather than joined, so the state is one row per hand.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.at(spark, output_dir)
    hands_df, actions_df, results_df = (
        stream_table(
            source,
            table,
            ["hand_id", *extra_columns],
            bookmarks(target, HAND_STATUS.name),
        )
        for table, extra_columns in {
            HANDS: ["session_id"],
            ACTIONS: [],
            RESULTS: ["is_winner"],
        }.items()
    )
    statuses_df = (
        union_by_name(
            [
                hands_df.select("hand_id", "session_id"),
                actions_df.selectExpr("hand_id", "true AS is_action"),
                results_df.selectExpr("hand_id", "true AS is_result", "is_winner"),
            ]
        )
        .groupBy("hand_id")
        .agg(
            F.max("session_id").alias("session_id"),
            F.count_if("is_action").alias("n_actions"),
            F.count_if("is_result").alias("n_results"),
            F.count_if("is_winner").alias("n_winners"),
        )
        .selectExpr(
            "*",
            """CASE WHEN session_id IS NULL THEN 'orphan'
                    WHEN n_actions = 0 THEN 'no_actions'
                    WHEN n_results = 0 THEN 'no_results'
                    WHEN n_winners > 1 THEN 'multiple_winners'
                    WHEN n_winners = 0 THEN 'no_winner'
                    ELSE 'complete' END AS status""",
        )
    )
    return upsert_stream(statuses_df, target, HAND_STATUS, every)


def stream_player_aggression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain decision counts and the aggression factor per nickname and street.

    The aggression factor is the ratio of bets and raises to calls.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.at(spark, output_dir)
    columns = ["player_name", "street", "action_type"]
    counts_df = (
        filter_decisions(
            stream_table(
                source, ACTIONS, columns, bookmarks(target, PLAYER_AGGRESSION.name)
            )
        )
        .filter("name_key IS NOT NULL")
        .groupBy("name_key", "street")
        .agg(
            F.count_if(has_action_type("fold")).alias("n_folds"),
            F.count_if(has_action_type("check")).alias("n_checks"),
            F.count_if(has_action_type("call")).alias("n_calls"),
            F.count_if(has_action_type(*AGGRESSIVE_TYPES)).alias("n_aggressive"),
        )
        .selectExpr("*", "try_divide(n_aggressive, n_calls) AS aggression")
    )
    return upsert_stream(counts_df, target, PLAYER_AGGRESSION, every)
