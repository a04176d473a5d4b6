"""Tests that warehouse loads commit atomically and never modify existing files."""

from __future__ import annotations

import json
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from feltlake import Warehouse, schemas
from feltlake.jobs.ingest import ingest_lake_text
from feltlake.maintenance.upkeep import compact_tables
from feltlake.plans.parallel import run_in_parallel
from feltlake.plans.scratch import (
    CHECKPOINT_DIR,
    scratch_scope,
    get_scratch_root,
    spill,
)
from feltlake.schemas import Table
from feltlake.sources.folders import Location
from feltlake.sources.streams import stream_table
from feltlake.sources.warehouse import (
    MANIFEST_DIR,
    MAX_UPSERTS,
    append,
    replace,
    upsert,
)
from tests.support import assert_same_rows

NOTES = Table("notes", {"id": "bigint", "text": "string"}, key=("id",))
TAGS = Table(
    "tags", NOTES.columns, key=("id",), required=("text",), folders={"text": "text"}
)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NOTES.ddl)


def read_table_as_dict(spark, warehouse_dir, table=NOTES) -> dict:
    rows = Warehouse(spark, str(warehouse_dir)).read(table).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_append_upsert_and_replace(spark, notes, output_dir):
    warehouse = Warehouse.at(spark, output_dir)
    assert read_table_as_dict(spark, output_dir) == {}
    warehouse.load("a", [append(NOTES, notes((1, "a"), (2, "b"), (None, "c")))])
    warehouse.load("b", [upsert(NOTES, notes((2, "x"), (3, "y")))])
    warehouse.load("c", [upsert(NOTES, notes((3, "z"), (None, "n")))])
    assert read_table_as_dict(spark, output_dir) == {1: "a", 2: "x", 3: "z", None: "n"}
    warehouse.load("d", [replace(NOTES, warehouse.read(NOTES).filter("id > 1"))])
    assert read_table_as_dict(spark, output_dir) == {2: "x", 3: "z"}


def test_upserts_over_limit_are_compacted_leaving_unreferenced_directories(
    spark, output_dir
):
    warehouse = Warehouse.at(spark, output_dir)
    for n in range(MAX_UPSERTS + 2):
        warehouse.load(
            "a", [upsert(NOTES, spark.sql(f"SELECT {n % 3} AS id, '{n}' AS text"))]
        )
    assert read_table_as_dict(spark, output_dir) == {
        n % 3: str(n) for n in range(MAX_UPSERTS + 2)
    }
    assert [part.mode for part in warehouse.parts(NOTES)] == ["replace", "upsert"]
    assert len(warehouse.unused_folders(NOTES)) == MAX_UPSERTS + 1


def load_batches(warehouse, n_batches, before_write=lambda batch, table: None):
    """Load batches that each upsert one of three notes; even-numbered ones also append a tag."""
    df = warehouse.spark.range(1, n_batches + 1).selectExpr(
        "id", "string(id) AS text", "id AS batch_number"
    )
    changes = [
        upsert(NOTES, df.withColumn("id", df.id % 3)),
        append(TAGS, df.filter("id % 2 = 0")),
    ]
    warehouse.load_batches(
        "a", changes, n_batches, lambda batch: {"done": batch}, before_write
    )


def stop_in_batch_6(batch, table):
    if batch == 6 and table is TAGS:
        raise InterruptedError


def test_batch_commits_are_incremental_and_do_not_rewrite_earlier_batches(
    spark, output_dir
):
    n_batches = 2 * MAX_UPSERTS + 4
    load_batches(Warehouse.at(spark, output_dir), n_batches)
    manifest_files = sorted(Path(output_dir, MANIFEST_DIR).glob("[0-9]*.json"))
    part_counts = [
        len(json.loads(file.read_text())["parts"]) for file in manifest_files
    ]
    assert part_counts == [2] * (n_batches - 1) + [2 * n_batches, n_batches + 1]
    assert read_table_as_dict(spark, output_dir) == {
        n % 3: str(n) for n in range(1, n_batches + 1)
    }
    assert read_table_as_dict(spark, output_dir, TAGS) == {
        n: str(n) for n in range(2, n_batches + 1, 2)
    }


@pytest.mark.parametrize("earlier", [{}, {0: "old"}])
def test_readers_see_only_committed_batches(spark, notes, tmp_path, earlier):
    warehouse_dir = str(tmp_path / "stopped")
    warehouse = Warehouse.at(spark, warehouse_dir)
    if earlier:
        warehouse.load("a", [append(TAGS, notes(*earlier.items()))])
    with pytest.raises(InterruptedError):
        load_batches(warehouse, 8, stop_in_batch_6)

    reopened = Warehouse(spark, warehouse_dir)
    committed_tags = {**earlier, 2: "2", 4: "4"}
    assert reopened.notes == {"done": 5}
    assert [len(reopened.unused_folders(table)) for table in (NOTES, TAGS)] == [1, 0]
    assert read_table_as_dict(spark, warehouse_dir) == {0: "3", 1: "4", 2: "5"}
    assert read_table_as_dict(spark, warehouse_dir, TAGS) == committed_tags
    Warehouse.branch(spark, warehouse_dir, str(tmp_path / "branch"))
    assert read_table_as_dict(spark, tmp_path / "branch", TAGS) == committed_tags

    stream = stream_table(
        reopened, TAGS, ["id"], Location(spark, str(tmp_path / "bookmarks"))
    )
    writer = stream.writeStream.option("checkpointLocation", str(tmp_path / "progress"))
    writer.trigger(availableNow=True).start(str(tmp_path / "seen")).awaitTermination()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "seen")), [{"id": n} for n in committed_tags]
    )

    reopened.load("b", [append(TAGS, notes((9, "new")))])
    assert read_table_as_dict(spark, warehouse_dir, TAGS) == {
        **committed_tags,
        9: "new",
    }


def test_missing_staged_batches_are_not_committed_as_empty(spark, tmp_path):
    def move_staged_tags(batch, table):
        if batch == 3 and table is TAGS:
            (staging_dir,) = (tmp_path / TAGS.name).glob("scratch-*")
            staging_dir.rename(tmp_path / "elsewhere")

    with pytest.raises(FileNotFoundError):
        load_batches(Warehouse(spark, str(tmp_path)), 4, move_staged_tags)
    assert Warehouse(spark, str(tmp_path)).notes == {"done": 2}


def test_commit_metadata_persists_across_loads(spark, notes, output_dir):
    warehouse = Warehouse.at(spark, output_dir)
    warehouse.load("a", [append(NOTES, notes((1, "a")))], {"first": 1, "second": 1})
    warehouse.load("b", [], {"second": 2})
    assert Warehouse(spark, output_dir).notes == {"first": 1, "second": 2}


def test_compaction_merges_parts_and_preserves_rows(spark, odd_dir, output_dir):
    ingest_lake_text(spark, odd_dir, output_dir)
    before = Warehouse(spark, output_dir)
    report = compact_tables(
        spark, output_dir, output_dir, ["lake_documents", "hand_actions"]
    )
    assert sorted(
        row[:3] for row in report.filter("rows_before = rows_after").collect()
    ) == [
        ("hand_actions", 1, 1),
        ("lake_documents", 2, 1),
    ]
    for table in (schemas.LAKE, schemas.ACTIONS):
        assert_same_rows(Warehouse(spark, output_dir).read(table), before.read(table))
    with pytest.raises(ValueError, match="typo"):
        compact_tables(spark, odd_dir, tables=["typo"])


def test_multi_table_load_commits_nothing_when_one_write_fails(
    spark, notes, output_dir
):
    failing_df = notes((1, "a")).selectExpr(
        "id", "string(raise_error('disk full')) AS text"
    )
    with pytest.raises(Exception, match="disk full"):
        Warehouse.at(spark, output_dir).load(
            "a", [append(NOTES, notes((1, "a"))), append(TAGS, failing_df)]
        )
    assert list(Path(output_dir).glob("notes/*/*.parquet"))
    assert read_table_as_dict(spark, output_dir) == {}


def test_concurrent_writer_is_rejected(spark, notes, output_dir):
    first_writer = Warehouse.at(spark, output_dir)
    second_writer = Warehouse.at(spark, output_dir)
    first_writer.load("a", [append(NOTES, notes((1, "a")))])
    with pytest.raises(FileExistsError):
        second_writer.load("b", [append(NOTES, notes((1, "b")))])
    assert read_table_as_dict(spark, output_dir) == {1: "a"}


def test_branch_does_not_modify_source(spark, notes, tmp_path, output_dir):
    source = tmp_path / "source"
    notes((1, "a"), (2, "b")).write.parquet(str(source / "notes.parquet"))
    Warehouse(spark, str(source)).load("a", [upsert(NOTES, notes((2, "c")))])
    files = set(source.rglob("*"))

    Warehouse.branch(spark, str(source), output_dir).load(
        "b", [upsert(NOTES, notes((2, "d")))]
    )
    assert read_table_as_dict(spark, output_dir) == {1: "a", 2: "d"}
    assert read_table_as_dict(spark, source) == {1: "a", 2: "c"}
    assert set(source.rglob("*")) == files


def test_partition_values_round_trip_and_copy_is_self_contained(
    spark, notes, tmp_path, output_dir
):
    values = dict(enumerate(["007", "", "a/b", "..", "é=%", "2025-01-01", "A", "a "]))
    Warehouse.at(spark, output_dir).load("a", [append(TAGS, notes(*values.items()))])
    copy_dir = shutil.copytree(output_dir, tmp_path / "copy")
    assert read_table_as_dict(spark, copy_dir, TAGS) == values
    assert all(
        "/copy/" in file
        for file in Warehouse(spark, str(copy_dir)).read(TAGS).inputFiles()
    )


def test_missing_warehouse_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "typo"))


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    unscoped_df = spill(spark.range(4))
    with scratch_scope():
        (scoped_df,) = run_in_parallel(spark, [lambda: spill(spark.range(3))])
        files = [Location.of_url(spark, url) for url in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    checkpoint_root = Location(spark, spark.conf.get(CHECKPOINT_DIR))
    assert files and all(file.uri.startswith(checkpoint_root.uri) for file in files)
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 4


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_scratch_root(SimpleNamespace(sparkContext=sc, conf={}))
