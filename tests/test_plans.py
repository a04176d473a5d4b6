"""Test that skew-resistant plans match naive implementations and distribute work across tasks."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feltlake.cli import JOBS
from feltlake.operators.keys import assign_keys, first_unused_ids
from feltlake.plans import ordered
from feltlake.plans.graphs import connected_components
from feltlake.plans.kernels import reciprocal_sums
from feltlake.plans.neighbors import nearest_neighbors
from feltlake.plans.pairs import MAX_TILE_MEMBERS, count_cooccurrences, tiled_join
from feltlake.plans.parallel import spread
from feltlake.plans.skew import join_document_facts, lookup_join, anti_join_stored
from tests.support import assert_same_rows, settings

NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SMALL_TASKS_CONF = {
    "spark.sql.shuffle.partitions": "2",
    ordered.MAX_GROUP_ROWS: "2000",
    ordered.ROWS_PER_TASK: "2000",
}


def get_max_partition_share(df) -> float:
    partition_ids = df.select(
        F.spark_partition_id().alias("task"), F.hash("*")
    ).toPandas()["task"]
    partition_sizes = partition_ids.value_counts()
    return partition_sizes.max() / partition_sizes.sum()


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_aggregates_match_window_functions_and_split_hot_key(spark):
    df = spark.range(30_000).selectExpr(
        "CASE WHEN id % 4 = 0 THEN id % 97 WHEN id % 4 > 1 THEN -1 END AS k",
        "nullif(id * 7919 % 1000, 0) AS at",
        "id",
        "nullif(id * 31 % 17 - 8, 3) AS v",
    )
    over = "OVER (PARTITION BY k ORDER BY at, id"
    expected = df.selectExpr(
        "*",
        f"row_number() {over}) AS n",
        f"coalesce(sum(v) {over} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before",
        f"max(v + at) {over}) AS top",
        "coalesce(sum(v) OVER (PARTITION BY k), 0) AS whole",
        f"lag(id) {over}) AS last_id",
    )
    with settings(
        spark, {**NO_COALESCE_OR_BROADCAST_CONF, ordered.MAX_GROUP_ROWS: "1000"}
    ):
        actual = ordered.add_running_aggregates(
            df,
            ["k"],
            ["at", "id"],
            n=ordered.count(),
            before=ordered.total("v", ordered.PRECEDING_FRAME),
            top=ordered.max_aggregate(F.expr("v + at")),
            whole=ordered.total("v", ordered.UNBOUNDED_FRAME),
            last_id=ordered.lag_aggregate(["at", "id"]),
        ).withColumn("last_id", F.col("last_id.id"))
        assert_same_rows(actual, expected)
        assert get_max_partition_share(actual) < 0.35


def write_fold_actions(spark, data_dir, n_actions: int, per_hand: int) -> str:
    """Write synthetic hands containing only fold actions by two players, with no street."""
    spark.range(n_actions).selectExpr(
        "id AS action_id",
        f"id div {per_hand} AS hand_id",
        "id % 2 AS player_id",
        "'fold' AS action_type",
    ).write.parquet(f"{data_dir}/hand_actions.parquet")
    return str(data_dir)


def collect_with_partition_ids(df):
    return df.withColumn("task", F.spark_partition_id()).toPandas()


@pytest.mark.parametrize(
    "n_actions, per_hand", [(10_000, 10), (40_000, 10), (20_000, 20_000)]
)
def test_hand_replay_partition_size_is_bounded(spark, tmp_path, n_actions, per_hand):
    data_dir = write_fold_actions(spark, tmp_path, n_actions, per_hand)
    with settings(spark, SMALL_TASKS_CONF):
        replayed = collect_with_partition_ids(
            JOBS["hand_replay"](spark, data_dir)
        ).sort_values("action_id")
    assert list(replayed["step"]) == [n % per_hand + 1 for n in range(n_actions)]
    assert list(replayed["players_left"]) == [
        int(n % per_hand == 0) for n in range(n_actions)
    ]
    assert replayed["task"].value_counts().max() < 4000


@pytest.mark.parametrize("n_actions", [10_000, 40_000])
def test_illegal_action_audit_partition_size_is_bounded(spark, tmp_path, n_actions):
    data_dir = write_fold_actions(spark, tmp_path, n_actions, per_hand=10)
    with settings(spark, SMALL_TASKS_CONF):
        violations = collect_with_partition_ids(
            JOBS["illegal_action_audit"](spark, data_dir)
        )
    assert violations.groupby("rule")["action_id"].apply(sorted).to_dict() == {
        "after_fold": [n for n in range(n_actions) if n % 10 > 1],
        "unknown_street": list(range(n_actions)),
    }
    assert violations.groupby("task")["action_id"].nunique().max() < 4000


def test_keys_are_gapless_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("string(id * 7919 % 5000) AS name")
    expected = dict(zip(sorted(map(str, range(5000))), range(2**40, 2**41)))
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        for n_partitions in (1, 7):
            keyed_df = assign_keys(
                df.repartition(n_partitions), ["name"], "key", start=2**40
            )
            assert dict(keyed_df.collect()) == expected
        assert assign_keys(df.limit(0), ["name"], "key").isEmpty()


def test_first_unused_ids_exceed_dangling_ids_and_ignore_extreme_values(spark):
    parents = spark.createDataFrame([(5,)], "a bigint")
    children = spark.createDataFrame([(9, -4), (2**63 - 1, None)], "a bigint, b bigint")
    assert first_unused_ids([parents, children], ["a", "b"]) == {"a": 10, "b": 1}


def test_lookup_join_against_aggregate_splits_hot_key(spark):
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        "id", "nullif(IF(id % 2 = 0, 0, id % 999), 5) AS k"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF | skew_join_conf):
        key_counts = df.groupBy("k").count()
        assert get_max_partition_share(df.join(key_counts, "k", "left")) > 0.5
        assert get_max_partition_share(lookup_join(df, key_counts, ["k"])) < 0.2
        assert (
            lookup_join(df, key_counts, ["k"])
            .where("k IS NULL AND count IS NOT NULL")
            .isEmpty()
        )


@pytest.mark.parametrize("tile", ["7", "1000"])
def test_cooccurrence_counts_match_brute_force(spark, tile):
    rng = random.Random(3)
    groups = [rng.sample(range(60), size) for size in [1, 2, 3, 3, 5, 9, 40, 55]] * 2
    members = spark.createDataFrame(
        [(g, m) for g, group in enumerate(groups) for m in group], "g int, m int"
    )
    with settings(spark, {MAX_TILE_MEMBERS: tile}):
        pairs = (
            count_cooccurrences(members, "g")
            .groupBy("a.m", "b.m")
            .sum("n_groups")
            .collect()
        )
    assert {(a, b): n for a, b, n in pairs} == Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )


@pytest.mark.parametrize("tile", ["1000", "7"])
def test_reciprocal_sums_match_brute_force_across_18_orders_of_magnitude(spark, tile):
    values = 10 ** np.random.default_rng(2).uniform(-9, 9, 300)
    groups = np.minimum(np.arange(300) // 3, 20)
    data = {
        "id": range(300),
        "g": groups,
        "v": values,
        "n_members": np.bincount(groups)[groups],
    }
    with settings(spark, {MAX_TILE_MEMBERS: tile}):
        partial_sums = reciprocal_sums(
            spark.createDataFrame(pa.table(data)), ["g"], "id", "v"
        ).toPandas()
    actual = partial_sums.groupby("id").sum()
    expected = ((groups[:, None] == groups) / (values[:, None] + values)).sum(axis=1)
    assert np.allclose(actual["reciprocals"], expected, rtol=1e-11, atol=0)
    assert (actual["is_own_tile"] == 1).all()


def test_tiled_join_matches_inner_join_and_splits_hot_key(spark):
    left_df = spark.range(90).selectExpr("least(id, 10) AS k", "id AS a")
    right_df = left_df.withColumnRenamed("a", "b")
    with settings(spark, {MAX_TILE_MEMBERS: "5"}):
        joined_df = tiled_join(left_df, right_df, ["k"]).withColumn(
            "task", F.spark_partition_id()
        )
        assert_same_rows(joined_df.drop("task"), left_df.join(right_df, "k"))
        assert joined_df.where("k = 10").select("task").distinct().count() > 3


def test_document_join_only_broadcasts_facts_known_to_be_small(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/lake_documents.parquet")
    facts = spark.range(10**9).toDF("doc_id")
    assert "BuildLeft" in get_physical_plan(documents.join(facts, "doc_id"))
    assert "Broadcast" not in get_physical_plan(
        join_document_facts(documents, facts, "doc_id")
    )
    assert "Broadcast" not in get_physical_plan(
        join_document_facts(documents, facts, "doc_id", n_facts=10**9)
    )
    assert "BuildRight" in get_physical_plan(
        join_document_facts(documents, facts.limit(9), "doc_id", n_facts=9)
    )


@pytest.mark.parametrize("n_rows", [None, 10])
def test_anti_join_drops_stored_keys_with_or_without_row_count(spark, n_rows):
    batch_df = spark.range(10).selectExpr("id % 2 AS a", "nullif(id, 3) AS b")
    stored_df = spark.range(600).selectExpr("0L AS a", "nullif(id % 6, 3) AS b")
    new_df = anti_join_stored(batch_df, stored_df, ["a", "b"], n_rows)
    assert_same_rows(new_df, batch_df.where("a = 1 OR b >= 6"))


def test_spread_repartitions_only_unsplittable_scans(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    random_data = pa.table(
        {"content": [random.randbytes(1 << 22) for _ in range(n_cores)]}
    )
    for rows_per_group, expect_shuffle in ((1, False), (n_cores, n_cores > 1)):
        path = str(tmp_path / f"{rows_per_group}.parquet")
        pq.write_table(random_data, path, row_group_size=rows_per_group)
        assert (
            "Exchange" in get_physical_plan(spread(spark.read.parquet(path)))
        ) == expect_shuffle


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((450, n) for n in range(400, 500)),
        (601, 602),
        (602, 600),
        (600, 601),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    )
    members = {0: range(1, 300), 400: range(401, 500), 600: (601, 602)}
    assert roots == {node: root for root, nodes in members.items() for node in nodes}


@pytest.mark.parametrize("n_points", [0, 1, 4, 1500])
def test_nearest_neighbors_are_exact_with_duplicate_points(spark, n_points):
    vectors = np.random.default_rng(1).random((n_points, 6)).round(1)
    vectors[: n_points // 3] = 0.5
    points = spark.createDataFrame(
        [(str(i), v) for i, v in enumerate(vectors.tolist())],
        "id string, vector array<double>",
    )
    actual = (
        nearest_neighbors(points, 5).toPandas().astype({"id": int, "neighbor": int})
    )
    actual = actual.sort_values(["id", "position"])

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert np.allclose(actual["distance"], distances[actual["id"], actual["neighbor"]])
    assert np.allclose(actual["distance"], np.sort(distances)[:, 1:6].ravel())
    assert not actual.duplicated(["id", "neighbor"]).any()
    assert (actual["id"] != actual["neighbor"]).all()


@pytest.mark.parametrize(
    "name",
    [
        "shred_sessions",
        "shred_players",
        "shred_hands",
        "audit_file_identity",
        "multiple_winners_from_files",
    ],
)
def test_documents_are_parsed_once_without_python_udfs(spark, sample_dir, name):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "9999"}):
        plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert plan.count("from_xml(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    ["health_panel", "validation_report", "plan_pending_batches", "ingest_lag_daily"],
)
def test_metadata_jobs_prune_xml_content_column(spark, sample_dir, name):
    assert "xml_content" not in get_physical_plan(JOBS[name](spark, sample_dir))
