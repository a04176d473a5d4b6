"""Tests that streaming jobs produce the same tables regardless of batching and restarts."""

from __future__ import annotations

import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from feltlake import Warehouse, repeatable, schemas
from feltlake.cli import JOBS
from feltlake.jobs.ingest import ingest_lake_text
from feltlake.jobs.shred import ShredStopped, shred_pending
from feltlake.streaming.files import stream_history, stream_lake_ingest
from tests import by_hand
from tests.support import (
    assert_same_rows,
    append_parquet_file,
    collect_rows,
    run_duckdb_sql,
    stored,
    write_tables,
    write_file_tree,
)

STREAMED_TABLES = {
    "stream_global_players": [schemas.LAKE],
    "stream_hand_validation": [schemas.HANDS, schemas.ACTIONS, schemas.RESULTS],
    "stream_player_aggression": [schemas.ACTIONS],
    "stream_rebuy_totals": [schemas.REBUYS_FEED],
    "stream_rebuy_bursts": [schemas.REBUYS_FEED],
}


def crash_before_batch_commit(monkeypatch, label: str, run_stream) -> None:
    """Fail a stream after a warehouse load commits but before Spark commits the micro-batch."""
    original_load = Warehouse.load

    def load_then_crash(self, name, *args):
        parts = original_load(self, name, *args)
        if label in name:
            raise RuntimeError("power cut")
        return parts

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Warehouse, "load", load_then_crash)
        run_stream()


def reference_player_identities(data_dir: str) -> list[dict]:
    identities = {}
    for document in by_hand.read_documents_in_upload_order(data_dir):
        loader = by_hand.ReferenceLoader().load_all([document])
        for row in loader.rows("global_players", "name_key", "player_name"):
            new_identity = {
                **row,
                "first_seen": document["upload_time"],
                "n_documents": 0,
            }
            identity = identities.setdefault(row["name_key"], new_identity)
            identity.update(
                last_seen=document["upload_time"],
                n_documents=identity["n_documents"] + 1,
            )
    return list(identities.values())


def reference_session_counts(files: list[by_hand.Document]) -> list[dict]:
    deduplicated_files = {}
    for file in sorted(files, key=lambda file: file["last_write_time"]):
        deduplicated_files.setdefault((file["lake"], file["xml_content"]), file)
    loader = by_hand.ReferenceLoader().load_all(deduplicated_files.values())
    return by_hand.counts_per_session(
        loader, "documents", "players", "hands", "actions", "results"
    )


def test_stream_global_players_matches_reference(spark, data_dir):
    assert_same_rows(
        JOBS["stream_global_players"](spark, data_dir),
        reference_player_identities(data_dir),
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_handles_late_data_restarts_and_batch_replay(
    spark, odd_dir, tmp_path, output_dir, monkeypatch, name
):
    static_tables = {
        table.name: stored(odd_dir, table)
        for table in (schemas.SESSIONS, schemas.PLAYERS)
    }
    input_dir = write_tables(tmp_path / "inbox", **static_tables)

    def run_stream():
        return JOBS[name](spark, input_dir, output_dir)

    for chunk_index in range(3):
        for table in STREAMED_TABLES[name]:
            rows = stored(odd_dir, table)
            random.Random(0).shuffle(rows)
            append_parquet_file(input_dir, table, rows[chunk_index::3])
        if chunk_index == 1:
            crash_before_batch_commit(monkeypatch, "batch", run_stream)
        result = run_stream()

    has_sql = name != "stream_global_players"
    assert_same_rows(
        result,
        (
            run_duckdb_sql(JOBS[name], odd_dir).to_pylist()
            if has_sql
            else reference_player_identities(odd_dir)
        ),
    )


def test_totals_are_recomputed_after_checkpoint_loss(spark, odd_dir, tmp_path):
    job = JOBS["stream_rebuy_totals"]
    job(spark, odd_dir, str(tmp_path / "original"))
    ignore_checkpoints = shutil.ignore_patterns("_streams")
    restored_dir = shutil.copytree(
        tmp_path / "original", tmp_path / "restored", ignore=ignore_checkpoints
    )
    assert_same_rows(
        job(spark, odd_dir, str(restored_dir)), run_duckdb_sql(job, odd_dir).to_pylist()
    )
    assert Warehouse(spark, str(restored_dir)).version == 2


def test_lake_ingest_deduplicates_late_arriving_files_by_content(
    spark, odd_dir, tmp_path, output_dir, monkeypatch
):
    input_dir = write_tables(
        tmp_path / "inbox", lake_documents=stored(odd_dir, schemas.LAKE)
    )
    history_files = stored(odd_dir, schemas.HISTORY_FILES)
    append_parquet_file(input_dir, schemas.HISTORY_FILES, history_files[::2])
    crash_before_batch_commit(
        monkeypatch, "ingest", lambda: stream_lake_ingest(spark, input_dir, output_dir)
    )
    append_parquet_file(
        input_dir, schemas.HISTORY_FILES, history_files[1::2] + history_files[:20]
    )
    added = collect_rows(stream_lake_ingest(spark, input_dir, output_dir))

    outcomes = by_hand.upload(by_hand.history_files(odd_dir), odd_dir, by_bytes=False)
    dedup_key_by_path = {
        file["rel_path"]: (file["lake"], digest) for file, digest, _ in outcomes
    }
    assert all(
        dedup_key_by_path[row.pop("rel_path")] == (row["lake"], row["sha256_hash"])
        for row in added
    )
    assert_same_rows(
        added,
        (
            {
                "lake": file["lake"],
                "sha256_hash": digest,
                "text_bytes": len(file["xml_content"].encode()),
            }
            for file, digest, outcome in outcomes
            if outcome == "added"
        ),
    )
    quarantined = Warehouse(spark, output_dir).read(schemas.REJECTED_FILES)
    assert quarantined.count() == sum(outcome == "rejected" for *_, outcome in outcomes)


def test_stream_history_builds_warehouse_from_packed_files(spark, sample_dir):
    expected = reference_session_counts(by_hand.history_files(sample_dir))
    assert_same_rows(stream_history(spark, sample_dir), expected)


def test_table_source_is_processed_incrementally_in_ordered_batches(
    spark, odd_dir, tmp_path, output_dir
):
    files = sorted(
        by_hand.history_files(odd_dir), key=lambda file: file["last_write_time"]
    )
    input_dir = write_tables(
        tmp_path / "inbox", history_files=[file.row for file in files[-6::-1]]
    )
    stream_history(spark, input_dir, output_dir, batch_size=len(files) // 2)
    append_parquet_file(
        input_dir, schemas.HISTORY_FILES, [file.row for file in files[-5:]]
    )
    result = stream_history(spark, input_dir, output_dir, batch_size=5)
    assert_same_rows(result, reference_session_counts(files))

    log = Warehouse(spark, output_dir).read(schemas.VALIDATION_LOG)
    assert log.count() == 3 * 7
    last_run = (
        log.orderBy(log.log_id.desc()).limit(7).select("check_name", "anomaly_count")
    )
    assert_same_rows(last_run, JOBS["anomaly_summary"](spark, output_dir))


def test_directory_source_breaks_ties_by_path_and_resumes_after_last_batch(
    spark, odd_dir, tmp_path, output_dir, monkeypatch
):
    files = by_hand.history_files(odd_dir)
    for file in files:
        file.row["last_write_time"] = repeatable.SINCE
    root = write_file_tree(tmp_path / "history", (file.row for file in files))

    def run_stream():
        return stream_history(
            spark, odd_dir, output_dir, root, batch_size=len(files) // 2 + 1
        )

    crash_before_batch_commit(monkeypatch, "validate", run_stream)
    crash_before_batch_commit(monkeypatch, "ingest", run_stream)
    assert_same_rows(run_stream(), reference_session_counts(files))
    log = Warehouse(spark, output_dir).read(schemas.VALIDATION_LOG)
    assert [row["count"] for row in log.groupBy("run_id").count().collect()] == [7, 7]


def test_streams_read_committed_loads_after_crash_and_compaction(
    spark, odd_dir, tmp_path
):
    warehouse_dir = str(shutil.copytree(odd_dir, tmp_path / "my [lake] 100%"))
    job_names = (
        "stream_global_players",
        "stream_hand_validation",
        "stream_player_aggression",
    )

    def run_streams(data_dir: str, output_subdir: str) -> list[list[dict]]:
        return [
            collect_rows(
                JOBS[name](spark, data_dir, str(tmp_path / output_subdir / name))
            )
            for name in job_names
        ]

    shred_pending(Warehouse(spark, warehouse_dir), per_lake=3)
    initial_results = run_streams(warehouse_dir, "live")
    ingest_lake_text(spark, warehouse_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with pytest.raises(ShredStopped):
        shred_pending(warehouse, should_stop=lambda _, table: table is schemas.LEDGER)
    shred_pending(warehouse)
    tables = (schemas.LAKE, schemas.HANDS, schemas.ACTIONS, schemas.RESULTS)
    warehouse.compact(tables)

    snapshot_dir = write_tables(
        tmp_path / "final", **{t.name: collect_rows(warehouse.read(t)) for t in tables}
    )
    expected = [
        reference_player_identities(snapshot_dir),
        *(run_duckdb_sql(JOBS[n], snapshot_dir).to_pylist() for n in job_names[1:]),
    ]
    for before, after, expected_rows in zip(
        initial_results, run_streams(warehouse_dir, "live"), expected
    ):
        assert before and before != after
        assert_same_rows(after, expected_rows)
