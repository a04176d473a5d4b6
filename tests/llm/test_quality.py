"""Tests for text quality statistics and the unsupervised label model."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from feltlake.llm.quality import (
    BAD,
    GOOD,
    drop_low_quality,
    fit_label_model,
    score_quality,
    compute_text_statistics,
)
from feltlake.llm.queries import document_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ids_and_texts,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows


def reference_statistics(text: str | None) -> dict:
    text, word_re = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_re.findall(text)
    lines = [line for line in text.split("\n") if word_re.search(line)]
    ngrams = list(zip(*(words[shift:] for shift in range(5))))
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


@pytest.fixture(scope="module")
def judged(spark, sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row for row in collect_rows(document_quality(spark, sample_dir))
    }


def test_sample_statistics_match_reference(judged, sample_dir):
    for row in table(sample_dir, "documents"):
        assert (
            reference_statistics(row["text"]).items() <= judged[row["doc_id"]].items()
        )


def test_predictions_agree_with_held_out_labels(judged, sample_dir):
    confusion_matrix = Counter(
        (label["quality"], judged[label["doc_id"]]["kept"])
        for label in table(sample_dir, "labels")
        if not judged[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    assert not any(row["kept"] and row["base_failed"] for row in judged.values())


def test_scores_edge_case_and_long_texts(spark):
    phrase = generate_text(1, 7)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        f"{phrase} <b> {phrase}\n \n \nx\nx\nx\r",
    ]
    texts += [
        f"{generate_text(2, 10)} {generate_text(3, 80)} {generate_text(2, 10)}",
        f"{generate_text(4, 60_000)} {generate_text(4, 9)}",
    ]
    result = collect_rows(
        score_quality(with_conflicting_columns(documents(spark, enumerate(texts))))
    )
    assert len(result) == len(texts)
    for row in result:
        assert reference_statistics(texts[row["doc_id"]]).items() <= row.items()
        assert 0 <= row["quality"] <= 1


def test_drops_low_quality_documents_but_tolerates_one_negative_vote(spark):
    clean_rows = [(n, generate_text(n, 20 + n)) for n in range(80)]
    clean_rows += [
        (None, generate_text(90, 70)),
        clean_rows[0],
        (91, generate_text(91, 200) + "\nYes.\nYes.\nYes."),
    ]
    # Synthetic low-quality documents.
    noisy_rows = [
        (100 + n, generate_text(n, 60).replace(" ", "### ")) for n in range(5)
    ]
    noisy_rows += [
        (None, " | ".join(w for w in generate_text(7, 90).split() if len(w) > 4)),
        (110, None),
    ]
    filtered_df = drop_low_quality(
        with_conflicting_columns(documents(spark, clean_rows + noisy_rows))
    )
    assert collect_ids_and_texts(filtered_df) == sorted(clean_rows, key=repr)


def test_clean_or_empty_corpus_is_unchanged(spark):
    clean_df = documents(spark, [(n, generate_text(n, 10 + n)) for n in range(150)])
    assert drop_low_quality(clean_df).count() == 150
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_label_model_recovers_accuracies_without_ground_truth():
    rng, pattern_counts = random.Random(1), Counter()
    accuracies = [(0.95, 0.9), (0.9, 0.6), (0.8, 0.8), (0.97, 0.5), (0.5, 0.5)]
    for _ in range(30_000):
        label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            label if rng.random() < accuracy[label == BAD] else -label
            for accuracy in accuracies
        )
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = fit_label_model(pattern_counts)
    assert model.share_good == pytest.approx(0.7, abs=0.02)
    assert model.accuracies == [pytest.approx(pair, abs=0.03) for pair in accuracies]


def test_statistics_plan_tokenizes_once_without_python_udfs_or_shuffles(
    spark, sample_dir
):
    plan = get_physical_plan(
        compute_text_statistics(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("transform(regexp_extract_all") == 1
