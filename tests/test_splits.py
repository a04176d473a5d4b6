"""Tests that scan parallelism scales with the actions table without changing the session config."""

from __future__ import annotations

import dataclasses
import uuid

import pytest
from pyspark.sql import functions as F

from feltlake import Warehouse
from feltlake.cli import JOBS
from feltlake.schemas import ACTIONS
from feltlake.sources.warehouse import append, read_tables, upsert
from tests.support import append_parquet_file, make_records, settings

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Force maximum-size splits, as on a table large enough to saturate all cores.
FULL_SPLITS_CONF = {"spark.sql.files.minPartitionNum": "1"}


def write_fold_action_files(data_dir, n_files: int) -> str:
    """Write one synthetic hand per file, whose player folds twice. Spark counts a file as 4 MB."""
    for hand_id in range(n_files):
        folds = [(2 * hand_id + turn, hand_id, 1, "flop", "fold") for turn in (0, 1)]
        append_parquet_file(
            data_dir,
            ACTIONS,
            make_records("action_id hand_id player_id street action_type", *folds),
        )
    return str(data_dir)


def get_max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("n_files", [16, 64])
@pytest.mark.parametrize(
    "name, turns", [("illegal_action_audit", [1]), ("hand_replay", [0, 1])]
)
def test_scan_task_count_scales_with_action_files(
    spark, tmp_path, name, turns, n_files
):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    with settings(spark, FULL_SPLITS_CONF):
        result = JOBS[name](spark, write_fold_action_files(tmp_path, n_files))
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action_ids = sorted(row.action_id for row in result.collect())
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
    assert action_ids == [
        2 * hand_id + turn for hand_id in range(n_files) for turn in turns
    ]

    tracker = sc.statusTracker()
    (scan_stage_id,) = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup(job_group))
    ).stageIds
    assert tracker.getStageInfo(scan_stage_id).numTasks == n_files // 4


@pytest.mark.parametrize(
    "size, files_per_task", [("1g", 4), ("8MB", 2), ("4194304", 1)]
)
def test_read_respects_smaller_session_split_size_and_preserves_config(
    spark, tmp_path, size, files_per_task
):
    with settings(spark, {**FULL_SPLITS_CONF, MAX_PARTITION_BYTES_KEY: size}):
        (actions,) = read_tables(spark, write_fold_action_files(tmp_path, 16), ACTIONS)
        assert get_max_partition_rows(actions) == 2 * files_per_task
        assert actions.sparkSession is spark
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == size


def test_actions_are_read_with_session_filesystem_config(spark, tmp_path):
    warehouse = Warehouse(spark, write_fold_action_files(tmp_path, 3))
    viewfs_path = "viewfs://archive/stored/hand_actions.parquet"
    parts = [part._replace(path=viewfs_path) for part in warehouse.parts(ACTIONS)]
    with settings(
        spark, {"fs.viewfs.mounttable.archive.link./stored": tmp_path.as_uri()}
    ):
        assert warehouse.read_parts(ACTIONS, parts).count() == 6


def test_large_loaded_file_is_split_across_tasks(spark, output_dir):
    table = dataclasses.replace(ACTIONS, split_bytes=64 << 10)
    warehouse = Warehouse.at(spark, output_dir)
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id AS action_id", "xxhash64(id) AS hand_id"
    )
    warehouse.load("one file", [append(table, df)])
    assert get_max_partition_rows(warehouse.read(table)) < 20_000

    for hand_id in (1, 2):
        updates = df.filter("action_id < 5").withColumn("hand_id", F.lit(hand_id))
        warehouse.load("move", [upsert(table, updates)])
    result = warehouse.read(table)
    assert (result.count(), result.filter("hand_id = 2").count()) == (100_000, 5)
