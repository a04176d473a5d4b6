"""Tests that each pipeline stage removes the content it targets and keeps clean documents."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "n_chars": pa.int64(),
    **dict.fromkeys(CONFLICTING_COLUMNS, pa.string()),
}


def write_corpus(data_dir, rows: list[tuple], items: list[str]) -> str:
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(COLUMNS)),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": items}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_targeted_content(spark, tmp_path, monkeypatch):
    footer = generate_text(100, 12)
    leaked_text = generate_text(101, 30)
    long_text = generate_text(102, 4000)
    clean_rows = [(n, f"{generate_text(n, 80)}\n{footer}") for n in range(20)] + [
        (20, long_text)
    ]
    bad_rows = [(30, None), (31, "spam " * 90)]
    bad_rows += [
        (40, f"{long_text} more"),
        (50, f"{generate_text(50, 90)} {leaked_text}"),
    ]
    data_dir = write_corpus(
        tmp_path, [*bad_rows, *clean_rows, clean_rows[3]], [leaked_text]
    )

    stage_dfs = []
    original_spill = corpus_pipeline.spill

    def capture_spill(df):
        stage_dfs.append(original_spill(df))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "spill", capture_spill)
    result_df = corpus_pipeline.run(spark, data_dir)

    clean_ids = list(range(21))
    assert all(df.columns == list(COLUMNS) for df in stage_dfs[:4])
    assert [sorted(row.doc_id for row in df.collect()) for df in stage_dfs[:4]] == [
        sorted([*clean_ids, *extra_ids])
        for extra_ids in ([3, 40, 50], [3, 40, 50], [50], [])
    ]
    assert [row.doc_id for row in stage_dfs[3].collect() if footer in row.text] == [0]
    assert {row.doc_id for row in result_df.collect()} == set(clean_ids)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], ["one item"])).collect()
        == []
    )
