"""Tests for scanning the landing folder and for reports that depend only on landing files."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import timedelta

import pytest

from feltlake import defaults, repeatable, schemas
from feltlake.jobs import landing
from feltlake.sources.landing import scan_history
from tests import by_hand
from tests.support import (
    assert_same_rows,
    collect_rows,
    stored,
    write_tables,
    write_file_tree,
)


@pytest.fixture(scope="module")
def tree(tmp_path_factory, odd_dir) -> str:
    root = tmp_path_factory.mktemp("tree") / "my [history] 100%"
    return write_file_tree(root, stored(odd_dir, schemas.HISTORY_FILES))


def reference_file_identity(file: by_hand.Document) -> dict:
    table_name = (file.raw("tablename") or "").strip(by_hand.XML_WHITESPACE) or None
    number_match = re.search("[0-9]{6,}", table_name or "")
    table_match = defaults.EXPECTED_TABLE_NUMBER in (table_name or "")
    file_match = (
        bool(file.attribute)
        and by_hand.stem(file["file_name"]).lower() == file.attribute.lower()
    )
    return {
        "rel_path": file["rel_path"],
        "session_code": file.attribute,
        "table_name": table_name,
        "table_number": number_match and number_match.group(),
        "table_match": table_match,
        "file_match": file_match,
        "is_valid": table_match and file_match,
    }


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"recursive": False},
        {"since": repeatable.SINCE},
        {"since": repeatable.SINCE - timedelta(microseconds=1)},
        {"lakes": ["Speed Tables 2", "é=%", "no such folder"]},
    ],
)
def test_directory_scan_matches_packed_parquet_scan(spark, odd_dir, tree, options):
    packed_df = scan_history(spark, f"{odd_dir}/history_files.parquet", **options).drop(
        "creation_time"
    )
    assert not packed_df.isEmpty()
    assert_same_rows(
        scan_history(spark, tree, **options).drop("creation_time"), packed_df
    )


def test_lists_all_history_files(spark, data_dir):
    columns = ("rel_path", "lake", "file_name", "nested")
    expected = [
        {**{name: file[name] for name in columns}, "file_size": len(file["content"])}
        for file in by_hand.history_files(data_dir)
    ]
    assert_same_rows(landing.list_history_files(spark, data_dir), expected)


def test_incremental_packing_stores_each_file_once(spark, data_dir):
    expected = [
        {
            **{
                n: file[n]
                for n in ("rel_path", "lake", "creation_time", "last_write_time")
            },
            "pack_run": 1 + (file["last_write_time"] > repeatable.SINCE),
            "file_size": len(file["content"]),
            "byte_hash": by_hand.sha256(file["content"]),
        }
        for file in by_hand.history_files(data_dir)
    ]
    assert_same_rows(repeatable.pack_history_files(spark, data_dir), expected)


def test_packing_includes_hidden_new_and_modified_files(spark, tmp_path, output_dir):
    def write_files(content: bytes, *paths: str) -> str:
        file_fields = {"content": content, "last_write_time": repeatable.SINCE}
        return write_file_tree(
            tmp_path / "tree", ({"rel_path": path, **file_fields} for path in paths)
        )

    def run_pack() -> dict[str, int]:
        packed_df = landing.pack_history_files(
            spark, "", output_dir, root, ["Tables", "_Old", "None"]
        )
        return dict(packed_df.select("rel_path", "pack_run").collect())

    hidden_paths = ["Tables/_b.xml", "Tables/.c.xml", "_Old/d.xml", "Tables/_sub/e.xml"]
    root = write_files(b"first", "Tables/a.xml", "Unwanted/f.xml", *hidden_paths)
    assert run_pack() == dict.fromkeys(["Tables/a.xml", *hidden_paths], 1)
    write_files(b"grown since", "Tables/a.xml", "_Old/late.xml")
    assert (
        run_pack()
        == run_pack()
        == {**dict.fromkeys(hidden_paths, 1), "Tables/a.xml": 2, "_Old/late.xml": 2}
    )
    assert_same_rows(
        scan_history(spark, output_dir), scan_history(spark, root, ["Tables", "_Old"])
    )


def test_missing_lakes_and_empty_roots_return_no_files(spark, tree, tmp_path):
    assert scan_history(spark, tree, lakes=["no such folder"]).isEmpty()
    assert scan_history(spark, str(tmp_path)).isEmpty()


def test_manifest_lists_files_written_strictly_after_cutoff(spark, data_dir):
    files = by_hand.history_files(data_dir)
    expected = [
        {
            **{
                name: file[name]
                for name in ("rel_path", "lake", "file_name", "last_write_time")
            },
            "file_size": len(file["content"]),
            "byte_hash": by_hand.sha256(file["content"]),
            "text_hash": by_hand.sha256(file["xml_content"]),
        }
        for file in files
        if file["last_write_time"] > repeatable.SINCE
    ]
    assert_same_rows(repeatable.scan_history_since(spark, data_dir), expected)
    assert landing.scan_history_since(spark, data_dir).count() == len(files)


def test_duplicate_files_are_grouped_by_lake_and_text_hash(spark, data_dir):
    groups = defaultdict(list)
    for file in by_hand.history_files(data_dir):
        groups[file["lake"], by_hand.sha256(file["xml_content"])].append(file)
    expected = [
        {
            "lake": lake,
            "text_hash": digest,
            "first_path": files[0]["rel_path"],
            "n_files": len(files),
            "n_encodings": len({file["content"] for file in files}),
            "spare_bytes": sum(len(file["content"]) for file in files[1:]),
        }
        for (lake, digest), files in groups.items()
        if digest and len(files) > 1
    ]
    assert expected
    assert_same_rows(landing.file_copies(spark, data_dir), expected)


def test_files_are_indexed_by_table_number(spark, data_dir):
    files_by_table = defaultdict(list)
    for file in by_hand.history_files(data_dir):
        files_by_table[
            file["lake"], reference_file_identity(file)["table_number"]
        ].append(file)
    expected = [
        {
            "lake": lake,
            "table_number": table_number,
            "n_files": len(files),
            "newest_path": max(files, key=lambda file: file["last_write_time"])[
                "rel_path"
            ],
            "last_write_time": max(file["last_write_time"] for file in files),
        }
        for (lake, table_number), files in files_by_table.items()
        if table_number
    ]
    assert expected
    assert_same_rows(landing.files_per_table(spark, data_dir), expected)


def test_normalized_xml_session_codes_and_malformed_files_match_reference(
    spark, data_dir
):
    files = by_hand.history_files(data_dir)

    def collect_by_path(job, *columns):
        return {
            row["rel_path"]: [row[c] for c in columns]
            for row in collect_rows(job(spark, data_dir))
        }

    assert collect_by_path(landing.normalize_documents, "xml_content") == {
        file["rel_path"]: [file["xml_content"]] for file in files
    }
    assert collect_by_path(
        landing.file_session_codes, "session_code", "from_file_name"
    ) == {
        file["rel_path"]: [file.code, not file.attribute]
        for file in files
        if file.is_session
    }
    assert collect_by_path(landing.malformed_files, "reason") == {
        file["rel_path"]: [
            "undecodable" if file["xml_content"] is None else "not_session"
        ]
        for file in files
        if not file.is_session
    }


def test_file_identity_audit_checks_every_session_document(spark, data_dir):
    expected = [
        reference_file_identity(file)
        for file in by_hand.history_files(data_dir)
        if file.is_session
    ]
    assert_same_rows(landing.audit_file_identity(spark, data_dir), expected)


def test_latest_file_per_lake_is_checked_even_if_malformed(spark, data_dir):
    latest_by_lake = {}
    for file in by_hand.history_files(data_dir):
        latest = latest_by_lake.get(file["lake"])
        if not file["nested"] and (
            not latest or file["last_write_time"] > latest["last_write_time"]
        ):
            latest_by_lake[file["lake"]] = file
    expected = [
        {"lake": lake, "last_write_time": file["last_write_time"]}
        | {
            name: value
            for name, value in reference_file_identity(file).items()
            if not name.endswith("_match")
        }
        for lake, file in latest_by_lake.items()
    ]
    assert_same_rows(landing.latest_file_check(spark, data_dir), expected)


@pytest.mark.parametrize("n_empty", [1, 20])
def test_latest_file_check_skips_empty_files(spark, tmp_path, n_empty):
    files = [
        {
            "rel_path": f"Tables/{age}.xml",
            "content": b"" if age < n_empty else b"<session/>",
            "last_write_time": repeatable.SINCE - timedelta(hours=age),
        }
        for age in range(30)
    ]
    data_dir = write_tables(tmp_path / "packed", history_files=files)
    for root in (None, write_file_tree(tmp_path / "tree", files)):
        (latest,) = collect_rows(landing.latest_file_check(spark, data_dir, root=root))
        assert latest["rel_path"] == f"Tables/{n_empty}.xml"


def test_files_at_or_before_cutoff_are_not_opened(spark, tmp_path):
    old_file = {
        "rel_path": "Tables/old.xml",
        "content": b"<a/>",
        "last_write_time": repeatable.SINCE,
    }
    root = write_file_tree(
        tmp_path, [old_file, {"rel_path": "Tables/new.xml", "content": b"<b/>"}]
    )
    recent_df = scan_history(spark, root, since=repeatable.SINCE)
    (tmp_path / old_file["rel_path"]).unlink()
    assert [row["content"] for row in collect_rows(recent_df)] == [b"<b/>"]


def test_detects_split_pots_in_raw_files(spark, data_dir):
    expected = []
    for file in by_hand.history_files(data_dir):
        loader = by_hand.ReferenceLoader().load_all([file])
        loader.added["results"] = [
            row for row in loader.added["results"] if row["is_winner"]
        ]
        winnings = loader.tally("results", "hand_number", "winnings")
        expected += [
            {
                "rel_path": file["rel_path"],
                "hand_number": hand_number,
                "session_code": file.code,
                "winners": n_winners,
                "total_winnings": winnings[hand_number],
            }
            for hand_number, n_winners in loader.tally("results", "hand_number").items()
            if n_winners > 1
        ]
    assert expected
    assert_same_rows(landing.multiple_winners_from_files(spark, data_dir), expected)
