"""Tests of line deduplication against SQL and Python references, including across partitions."""

from __future__ import annotations

import random
from importlib.resources import files

import duckdb
from pyspark.sql import functions as F

from feltlake.llm.line_dedup import drop_repeated_lines, compute_keep_bitmaps
from feltlake.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ids_and_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings

# Force many small range partitions, each read in many small Arrow batches.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    first_doc_id_by_key, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_id_by_key.setdefault(key, doc_id) == doc_id
        ]
        result.append(
            (doc_id, text if retained_lines == lines else "\n".join(retained_lines))
        )
    return sorted(result, key=repr)


def test_sample_report_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as db:
        db.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        sql = (files("feltlake.llm") / "deduplicated_lines.sql").read_text()
        expected = db.sql(sql).to_arrow_table().to_pylist()
    assert any(row["n_dropped"] for row in expected)
    assert_same_rows(deduplicated_lines(spark, sample_dir), expected)


def test_keeps_duplicate_lines_only_in_first_document_across_partitions(spark):
    rng = random.Random(1)
    lines = (
        ["a very common line"] * 30
        + [generate_text(n, 3) for n in range(40)]
        + ["short", ""]
    )
    rows = [
        (n - 50, "\n".join(rng.choices(lines, k=rng.randint(1, 6)))) for n in range(300)
    ]
    rng.shuffle(rows)
    with settings(spark, MANY_PARTITIONS_CONF):
        actual = collect_ids_and_texts(
            drop_repeated_lines(with_conflicting_columns(documents(spark, rows)))
        )
    assert actual == reference_line_dedup(rows)


def test_handles_edge_cases_and_very_long_documents(spark):
    numbered_lines = [f"line number {n}" for n in range(40_000)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "Ten chars!\nnine char\nÉgal en majuscule\nTen chars!"),
        (11, " \tTEN CHARS!\r\nnine char\négal en majuscule\n\xa0Ten chars!\n"),
        *[(12, "ten chars!\nin a repeated row")] * 2,
        (12, "in a repeated row\nand more of the same id"),
        (None, "in a repeated row\nonly without an id"),
        (13, "\n".join(numbered_lines[::2])),
        (14, "\n".join(numbered_lines)),
        (15, "ten chars!"),
    ]
    deduplicated_df = drop_repeated_lines(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_ids_and_texts(deduplicated_df) == reference_line_dedup(rows)


def test_bitmaps_are_run_length_encoded_and_n_chars_is_updated(spark):
    df = documents(
        spark, [(1, "a shared line"), (2, "a\nb\na shared line\na shared line\nc")]
    )
    bitmap = compute_keep_bitmaps(df).filter("doc_id = 2").first()
    assert (bitmap.n_lines, bitmap.n_dropped, bitmap.keep) == (5, 2, [(0, 2), (4, 1)])
    deduplicated_df = drop_repeated_lines(df.withColumn("n_chars", F.length("text")))
    assert sorted(deduplicated_df.collect()) == [
        (1, "a shared line", 13),
        (2, "a\nb\nc", 5),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
