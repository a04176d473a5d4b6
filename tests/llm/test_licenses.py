"""Tests that license scans detect all base phrases as well as filled-in or edited notices."""

from __future__ import annotations

import re

from feltlake.llm.licenses import BASE_TEMPLATES, scan_licenses, load_standard_templates
from feltlake.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def find_base_phrase_positions(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(template.text.split(), template.label) for template in BASE_TEMPLATES]
    return len(words), [
        (position, label)
        for position, word in enumerate(words)
        for phrase, label in phrases
        if word == phrase[0] and words[position : position + len(phrase)] == phrase
    ]


def get_longest_template_text(label: str) -> str:
    return max((t.text for t in load_standard_templates() if t.label == label), key=len)


def findings(spark, texts: list[str]) -> list[list]:
    return [
        row.findings
        for row in scan_licenses(documents(spark, enumerate(texts))).collect()
    ]


def test_sample_report_matches_brute_force_search(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}
    rows = document_licenses(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        n_words, matches = find_base_phrase_positions(texts[row.doc_id])
        starts = [position for position, _ in matches] or [None]
        labels = {label for _, label in matches}
        assert row[1:6] == (
            n_words,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and row.score == bool(row.labels)
        assert ("gpl-3" in row.labels) >= (
            "Public License, version 3" in texts[row.doc_id]
        )


def test_handles_edge_cases_and_phrases_inside_longer_matches(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by",
        "nc",
        "CC-BY-NC cc_by_nc-sa cc by cc by nc",
        "écc by nc",
    ]
    texts += [
        get_longest_template_text("apache-2") * 3,
        f"{generate_text(1, 60_000)} under the MIT license",
    ]
    rows = [*enumerate(texts), *[(None, "Under the\nMIT License.")] * 2]
    actual = scan_licenses(with_conflicting_columns(documents(spark, rows))).collect()
    assert [
        (
            row.doc_id,
            row.n_words,
            [(f.first_word, f.label) for f in row.findings if f.is_base],
        )
        for row in actual
    ] == [(doc_id, *find_base_phrase_positions(text)) for doc_id, text in rows]


def test_each_template_matches_only_its_own_license(spark):
    templates = load_standard_templates()
    for template, matches in zip(
        templates, findings(spark, [f"# {t.text} #" for t in templates])
    ):
        same_type_matches = [f for f in matches if f.is_base == template.is_base]
        assert [(f.label, f.first_word, f.coverage) for f in same_type_matches] == [
            (template.label, 0, 1)
        ]


def test_chains_matches_across_edits_unless_reordered_or_far_apart(spark):
    # These license notices are deliberately modified for the test.
    bsd_notice = get_longest_template_text("bsd-3-clause").replace(
        "the copyright holder", "Acme Tools Ltd"
    )
    words = get_longest_template_text("mit").split()
    chunks = [" ".join(words[start : start + 15]) for start in range(0, len(words), 15)]
    texts = [
        f"{generate_text(1, 50)} {re.sub('[123][.]', '*', bsd_notice)}",
        " and also ".join(chunks[1:]),
    ]
    texts += [" x ".join(reversed(chunks)), f" {generate_text(2, 40)} ".join(chunks)]
    [bsd], [mit], reordered, scattered = findings(spark, texts)
    assert (bsd.label, bsd.first_word, bsd.template_first) == ("bsd-3-clause", 50, 0)
    assert (mit.label, mit.first_word, mit.template_first) == ("mit", 0, 15)
    assert 0.9 < bsd.coverage < 1 and 0.8 < mit.coverage < 0.85
    assert reordered == scattered == []


def test_handles_empty_corpus_or_template_list(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert scan_licenses(documents(spark, [(1, "cc by nc")]), []).collect() == [
        (1, 3, [])
    ]
