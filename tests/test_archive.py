"""Tests for lake verification, compaction, restoration, reconciliation and profiling."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path

from feltlake import Warehouse, schemas
from feltlake.jobs.shred import shred_lake
from feltlake.maintenance import archive
from feltlake.sources.lake import read_lake, read_pending
from tests import by_hand
from tests.support import assert_same_rows, collect_rows, write_tables


def test_hash_verification_maps_corrupt_documents_to_source_files(spark, data_dir):
    files = reversed(by_hand.history_files(data_dir))
    path_by_hash = {
        by_hand.sha256(file["xml_content"]): file["rel_path"] for file in files
    }
    expected = [
        {
            "doc_id": document["doc_id"],
            "lake": document["lake"],
            "stored_hash": document["sha256_hash"],
            "actual_hash": actual_hash,
            "source_path": path_by_hash.get(document["sha256_hash"]),
        }
        for document in by_hand.lake_documents(data_dir)
        if (actual_hash := by_hand.sha256(document["xml_content"]))
        != document["sha256_hash"]
    ]
    assert expected
    assert_same_rows(archive.lake_hash_verify(spark, data_dir), expected)


def test_compaction_deduplicates_and_partitions_by_month(spark, odd_dir, output_dir):
    retained_df = archive.lake_dedup_compact(spark, odd_dir, output_dir).select(
        "doc_id", "processed"
    )
    original_df = Warehouse(spark, odd_dir).read(schemas.LAKE).drop("processed")
    assert_same_rows(
        read_lake(Warehouse(spark, output_dir)), original_df.join(retained_df, "doc_id")
    )
    assert list(
        Path(output_dir).glob("lake_documents/*/lake=Tables/upload_month=2025-10-01")
    )

    rerun_rows = collect_rows(archive.lake_dedup_compact(spark, odd_dir, output_dir))
    assert {(row["n_copies"], row["bytes_saved"]) for row in rerun_rows} == {(1, 0)}


def test_compaction_removes_references_to_dropped_duplicates(
    spark, odd_dir, output_dir
):
    shred_lake(spark, odd_dir, output_dir)
    before = Warehouse(spark, output_dir)
    retained_df = archive.lake_dedup_compact(spark, odd_dir, output_dir).select(
        "doc_id"
    )
    after = Warehouse(spark, output_dir)
    for table in (schemas.LEDGER, schemas.REJECTED_ELEMENTS):
        assert after.read(table).count() < before.read(table).count()
        assert_same_rows(
            after.read(table), before.read(table).join(retained_df, "doc_id")
        )
    assert read_pending(after).isEmpty()


def test_restored_files_match_manifest(spark, odd_dir, tmp_path):
    restore_dir = tmp_path / "deep" / "restore 100%"
    for _ in range(2):
        manifest = collect_rows(
            archive.restore_history_files(spark, odd_dir, str(restore_dir))
        )
        restored_hashes = {
            str(path.relative_to(restore_dir)): by_hand.sha256(path.read_bytes())
            for path in tmp_path.rglob("*")
            if path.is_file()
        }
        assert restored_hashes == {
            row["rel_path"]: row["sha256_hash"] for row in manifest
        }


def test_reconciliation_requeues_documents_with_missing_warehouse_rows(
    spark, data_dir, output_dir
):
    loaded_keys = by_hand.ReferenceLoader(data_dir).seen
    findings = (
        {
            "doc_id": d["doc_id"],
            "session_key": d.key,
            "session_missing": ("sessions", d.key) not in loaded_keys,
            "missing_players": sum(
                ("players", d.key, name) not in loaded_keys for name in d.names
            ),
            "missing_hands": sum(
                ("hands", d.key, number) not in loaded_keys for number in d.numbers
            ),
        }
        for d in by_hand.lake_documents(data_dir, processed=True)
        if d.loadable
    )
    expected = [row for row in findings if any(list(row.values())[2:])]
    assert expected
    assert_same_rows(
        archive.lake_warehouse_reconcile(spark, data_dir, output_dir), expected
    )

    shredded_ids = {
        row["doc_id"] for row in collect_rows(shred_lake(spark, data_dir, output_dir))
    }
    assert shredded_ids >= {row["doc_id"] for row in expected}
    assert archive.lake_warehouse_reconcile(spark, data_dir, output_dir).isEmpty()


def test_reports_sessions_and_hands_not_recoverable_from_lake(spark, data_dir):
    recoverable_keys = (
        by_hand.ReferenceLoader().load_all(by_hand.lake_documents(data_dir)).seen
    )
    missing_keys = [
        key
        for key in by_hand.ReferenceLoader(data_dir).seen - recoverable_keys
        if None not in key
    ]
    missing_sessions = {code for table, code, *_ in missing_keys if table == "sessions"}
    missing_hands = Counter(
        code for table, code, *_ in missing_keys if table == "hands"
    )
    assert missing_sessions and missing_hands
    assert_same_rows(
        archive.unarchived_sessions(spark, data_dir),
        (
            {
                "session_key": code,
                "session_lost": code in missing_sessions,
                "hands_lost": missing_hands[code],
            }
            for code in missing_sessions | set(missing_hands)
        ),
    )


def test_archived_files_require_identical_content_in_same_lake(spark, data_dir):
    newest_first = reversed(by_hand.lake_documents(data_dir))
    doc_id_by_content = {
        (d["lake"], d["xml_content"]): d["doc_id"] for d in newest_first
    }
    expected = [
        {
            "rel_path": file["rel_path"],
            "file_size": len(file["content"]),
            "last_write_time": file["last_write_time"],
            "doc_id": doc_id_by_content[content_key],
        }
        for file in by_hand.history_files(data_dir)
        if (content_key := (file["lake"], file["xml_content"])) in doc_id_by_content
    ]
    assert expected
    assert_same_rows(archive.archived_files(spark, data_dir), expected)


def test_session_versions_report_changes_from_previous_version(spark, data_dir):
    versions = defaultdict(list)
    for document in by_hand.read_documents_in_upload_order(data_dir):
        if document.loadable:
            versions[document.key].append(document)
    change_types = {
        (True, True): "diverged",
        (True, False): "grown",
        (False, True): "shrunk",
    }
    expected = []
    for code, documents in versions.items():
        for version, (previous, document) in enumerate(
            zip([None, *documents], documents), 1
        ):
            previous_hands = previous.numbers if previous else set()
            added = document.numbers - previous_hands
            dropped = previous_hands - document.numbers
            if not previous:
                change = "first"
            elif previous["xml_content"] == document["xml_content"]:
                change = "copy"
            else:
                change = change_types.get((bool(added), bool(dropped)), "edited")
            if len(documents) > 1:
                expected.append(
                    {
                        "doc_id": document["doc_id"],
                        "session_key": code,
                        "version": version,
                        "n_hands": len(document.numbers),
                        "hands_added": len(added),
                        "hands_dropped": len(dropped),
                        "change": change,
                    }
                )
    assert_same_rows(archive.session_versions(spark, data_dir), expected)


def test_counts_xml_paths_per_lake(spark, data_dir):
    def iter_paths(element, parent_path=""):
        path = f"{parent_path}/{element.tag}"
        yield path
        yield from (f"{path}/@{name}" for name in element.attrib)
        for child in element:
            yield from iter_paths(child, path)

    path_counts = defaultdict(list)
    for document in by_hand.lake_documents(data_dir):
        if (root := by_hand.parse_xml(document["xml_content"])) is not None:
            for path, count in Counter(iter_paths(root)).items():
                path_counts[document["lake"], path].append(count)
    assert_same_rows(
        archive.xml_path_profile(spark, data_dir),
        (
            {
                "lake": lake,
                "path": path,
                "n_documents": len(counts),
                "n_nodes": sum(counts),
                "max_per_document": max(counts),
            }
            for (lake, path), counts in path_counts.items()
        ),
    )


def test_xml_paths_keep_prefixes_and_skip_namespace_declarations(spark, tmp_path):
    text = '<x:a xmlns="u" xmlns:x="v" xmlnsy="1" x:B="2"><?pi?><![CDATA[<c/>]]></x:a>'
    data_dir = write_tables(
        tmp_path, lake_documents=[{"lake": "L", "xml_content": text}]
    )
    paths = {
        row["path"] for row in collect_rows(archive.xml_path_profile(spark, data_dir))
    }
    assert paths == {"/x:a", "/x:a/@xmlnsy", "/x:a/@x:B"}
