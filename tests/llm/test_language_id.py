"""Tests for cross-parsing phrase counts and language identification on held-out documents."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feltlake.llm import language_id
from feltlake.llm.language_id import count_phrases, fit_languages, identify_languages
from feltlake.llm.queries import document_languages
from feltlake.llm.suffix_automaton import ROOT_STATE, SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

SHORT_TEXTS = st.text("abc", max_size=12)


@settings(deadline=None, database=None)
@given(st.lists(SHORT_TEXTS, max_size=4), st.text("abcd"))
def test_automaton_returns_longest_match_at_each_position(sequences, text):
    automaton = SuffixAutomaton(s.encode() for s in sequences)
    state = ROOT_STATE
    length = 0
    for end, byte in enumerate(text.encode(), 1):
        state, length = automaton.step(state, length, byte)
        match_lengths = [
            n
            for n in range(end + 1)
            if any(text[end - n : end] in s for s in sequences)
        ]
        assert length == max(match_lengths, default=0)


@settings(max_examples=50, deadline=None, database=None)
@given(
    st.lists(SHORT_TEXTS, max_size=4),
    st.lists(st.text("abcd", max_size=40), min_size=1),
)
def test_phrase_counts_match_greedy_substring_search(passages, texts):
    def count_greedy_phrases(text: str) -> int:
        if not text:
            return 0
        match_lengths = [
            n for n in range(len(text) + 1) if any(text[:n] in p for p in passages)
        ]
        return 1 + count_greedy_phrases(text[max([1, *match_lengths]) :])

    language = language_id._fit_language(
        "xx", [passage.encode() for passage in passages]
    )
    assert count_phrases(texts, [language])[:, 0].tolist() == list(
        map(count_greedy_phrases, texts)
    )


def test_identifies_languages_of_held_out_sample_documents(spark, sample_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in table(sample_dir, "documents")}
    rows = document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert 0.2 * len(rows) < len(is_correct) < 0.3 * len(rows)
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_handles_edge_cases_and_long_text_with_prefix_in_another_language(spark):
    to_greek = str.maketrans("abdefghiklmnoprstuvw", "αβδεφγηικλμνοπρστυψω")
    examples = [
        (n, generate_text(n, 80).translate(to_greek if n % 2 else {}))
        for n in range(20)
    ]
    train_df = documents(
        spark, [*examples, (None, "unlabelled"), (20, None), (21, "1 2 3")]
    )
    lang = F.expr("IF(doc_id > 19, 'empty', get(array('latin', 'greek'), doc_id % 2))")
    languages = fit_languages(
        with_conflicting_columns(train_df.withColumn("lang", lang))
    )
    assert [language.name for language in languages] == ["greek", "latin"]

    mixed_text = (
        f"{generate_text(30, 2000)} {generate_text(31, 60_000).translate(to_greek)}"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(32, 9)),
        (10, mixed_text),
        (10, mixed_text),
    ]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), languages
    ).collect()
    assert [(r.doc_id, r.score) for r in predictions if r.lang_pred == "und"] == [
        (doc_id, 0) for doc_id in (0, 1, 2, 3, 5)
    ]
    assert [r[:2] for r in predictions[-3:]] == [
        (None, "latin"),
        (10, "greek"),
        (10, "greek"),
    ]


def test_handles_empty_inputs(spark):
    languages = fit_languages(documents(spark, []).withColumn("lang", F.lit("en")))
    assert identify_languages(documents(spark, [(1, "word")]), languages).first() == (
        1,
        "und",
        0,
    )
    assert identify_languages(documents(spark, []), languages).collect() == []
