"""Tests for maximal segment search and calibrated toxicity scoring on held-out documents."""

from __future__ import annotations

from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feltlake.llm.queries import document_toxicity
from feltlake.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

# Synthetic toxic phrase made of invented words.
TOXIC_TEXT = "zörgling snarfle zörgish"


def reference_max_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int]]:
    """Find maximal segments by taking the shortest maximum-sum span and recursing on both sides."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    return [
        *reference_max_segments(scores, start, a),
        (a, b - 1),
        *reference_max_segments(scores, b, end),
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    doc_rows = [
        (n, f"{generate_text(n, 90)} {TOXIC_TEXT * (n < 30)} {generate_text(-n, 40)}")
        for n in range(1, 200)
    ]
    label_rows = [(n, int(n < 30)) for n in range(1, 220)]
    edge_case_labels = [(None, 1), (40, None), (41, 7), label_rows[0]]
    docs_df = with_conflicting_columns(
        documents(spark, [*doc_rows, doc_rows[0], (200, None), (None, TOXIC_TEXT)])
    )
    return fit_toxicity(
        docs_df, with_conflicting_columns(labels(spark, label_rows + edge_case_labels))
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(-6, 5), max_size=16))
def test_maximal_segments_match_reference(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert [
        s[:2] for s in find_maximal_segments(positive_steps)
    ] == reference_max_segments(scores, 0, len(scores))


def test_classifies_held_out_documents_within_error_bounds(spark, large_dir):
    true_labels = {row["doc_id"]: row["toxic"] for row in table(large_dir, "labels")}
    rows = document_toxicity(spark, large_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert outcomes.count((1, 0)) <= 0.08 * outcomes.count((1, 1))
    assert outcomes.count((0, 1)) <= 0.01 * outcomes.count((0, 0))


def test_returns_offsets_of_all_toxic_passages_in_long_text(spark, model):
    text = f"é {generate_text(1, 30_000)} {TOXIC_TEXT.upper()}! {generate_text(2, 30_000)} ({TOXIC_TEXT} is {TOXIC_TEXT})"
    docs_df = documents(spark, [(1, text), (2, generate_text(3, 60_000))])
    toxic, clean = score_toxicity(docs_df, model).collect()
    passages = [text[passage.start : passage.end] for passage in toxic.passages]
    assert passages == [TOXIC_TEXT.upper(), f"{TOXIC_TEXT} is {TOXIC_TEXT}"]
    assert toxic.score > 0.9 and clean.score < 0.1 and clean.passages == []


def test_flags_unseen_variants_of_toxic_stem_but_not_edge_case_texts(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "you «zörgface», you zörgs")] * 2]
    scored_rows = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert [row.score >= 0.5 for row in scored_rows] == [
        doc_id is None for doc_id, _ in rows
    ]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    docs_df = documents(spark, [(1, TOXIC_TEXT)])
    assert (
        score_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, []))).first().score
        < 0.5
    )
