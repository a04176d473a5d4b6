"""Tests for ingesting files into the lake."""

from __future__ import annotations

import pytest

from feltlake import Warehouse, schemas
from feltlake.jobs.ingest import (
    create_lake,
    ingest_lake,
    ingest_lake_bytes,
    ingest_lake_text,
)
from feltlake.maintenance.archive import lake_hash_verify
from feltlake.sources.landing import history_root, scan_history
from tests import by_hand
from tests.support import assert_same_rows, collect_rows, stored, write_tables


def assert_lake_and_quarantine_match(spark, data_dir, output_dir, outcomes):
    """Assert the lake holds its existing rows plus added files, and rejects are quarantined."""
    warehouse = Warehouse(spark, output_dir)
    lake_df = warehouse.read(schemas.LAKE)
    max_existing_id = max(row["doc_id"] for row in stored(data_dir, schemas.LAKE))
    assert_same_rows(
        lake_df.filter(lake_df.doc_id <= max_existing_id),
        Warehouse(spark, data_dir).read(schemas.LAKE),
    )

    added = [(file, digest) for file, digest, outcome in outcomes if outcome == "added"]
    assert_same_rows(
        lake_df.filter(lake_df.doc_id > max_existing_id)
        .filter("upload_time IS NOT NULL")
        .drop("upload_time"),
        (
            {
                **{
                    name: file[name]
                    for name in ("lake", "file_name", "rel_path", "xml_content")
                },
                "doc_id": doc_id,
                "file_size": len(file["content"]),
                "sha256_hash": digest,
                "text_sha256": by_hand.sha256(file["xml_content"]),
                "original_creation_time": file["creation_time"],
                "original_last_write_time": file["last_write_time"],
                "processed": False,
                "session_code": file.code,
            }
            for doc_id, (file, digest) in enumerate(added, max_existing_id + 1)
        ),
    )
    assert_same_rows(
        warehouse.read(schemas.REJECTED_FILES)
        .filter("reason IS NOT NULL")
        .select("rel_path", "content"),
        (
            {"rel_path": file["rel_path"], "content": file["content"]}
            for file, _, outcome in outcomes
            if outcome == "rejected"
        ),
    )


def test_text_hash_ingest_matches_reference_and_is_idempotent(
    spark, data_dir, output_dir
):
    files = [file for file in by_hand.history_files(data_dir) if not file["nested"]]
    outcomes = by_hand.upload(files, data_dir, by_bytes=False)
    assert_same_rows(
        ingest_lake_text(spark, data_dir, output_dir),
        (
            {
                "rel_path": file["rel_path"],
                "lake": file["lake"],
                "file_size": len(file["content"]),
                "sha256_hash": None if outcome == "rejected" else digest,
                "outcome": outcome.removesuffix("_hash"),
            }
            for file, digest, outcome in outcomes
        ),
    )
    rerun_df = ingest_lake_text(spark, data_dir, output_dir)
    assert {row["outcome"] for row in collect_rows(rerun_df)} == {
        "duplicate",
        "rejected",
    }
    assert_lake_and_quarantine_match(spark, data_dir, output_dir, outcomes)


def test_byte_hash_ingest_matches_reference_and_is_idempotent(
    spark, data_dir, output_dir
):
    outcomes = by_hand.upload(by_hand.history_files(data_dir), data_dir, by_bytes=True)
    assert len({outcome for *_, outcome in outcomes}) == 4
    assert_same_rows(
        ingest_lake_bytes(spark, data_dir, output_dir),
        (
            {
                "rel_path": file["rel_path"],
                "lake": file["lake"],
                "sha256_hash": digest,
                "session_code": file.code,
                "outcome": outcome,
            }
            for file, digest, outcome in outcomes
        ),
    )
    assert (
        ingest_lake_bytes(spark, data_dir, output_dir)
        .filter("outcome = 'added'")
        .isEmpty()
    )
    hash_mismatches_df = lake_hash_verify(
        spark, output_dir, root=history_root(spark, data_dir)
    )
    assert_same_rows(hash_mismatches_df, lake_hash_verify(spark, data_dir))
    assert_lake_and_quarantine_match(spark, data_dir, output_dir, outcomes)


def test_unknown_hash_mode_raises(spark, odd_dir, output_dir):
    files_df = scan_history(spark, history_root(spark, odd_dir))
    with pytest.raises(ValueError, match="hash_mode"):
        ingest_lake(files_df, Warehouse.at(spark, output_dir), hash_mode="md5")


def test_create_lake_deduplicates_selected_folders_by_text(spark, odd_dir, tmp_path):
    lakes = ["Tables", "007", "no such folder"]
    files = [file for file in by_hand.history_files(odd_dir) if file["lake"] in lakes]
    outcomes = by_hand.upload(files, write_tables(tmp_path), by_bytes=False)
    added = [(file, digest) for file, digest, outcome in outcomes if outcome == "added"]
    assert sorted(create_lake(spark, odd_dir, lakes=lakes).collect()) == [
        (doc_id, file["lake"], file["rel_path"], digest, file.code)
        for doc_id, (file, digest) in enumerate(added, 1)
    ]


@pytest.mark.parametrize("upload", [ingest_lake_text, ingest_lake_bytes])
def test_ingest_reads_only_selected_lakes(spark, odd_dir, upload):
    assert {row.lake for row in upload(spark, odd_dir, lakes=["Tables"]).collect()} == {
        "Tables"
    }
