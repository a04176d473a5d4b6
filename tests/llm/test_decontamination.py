"""Tests that benchmark items are detected at any document offset, without false positives."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from feltlake.llm import decontamination
from feltlake.llm.decontamination import drop_contaminated, find_contamination
from feltlake.llm.queries import contaminated_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ids_and_texts,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import settings


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def get_match_similarities(spark, rows, items, **options) -> dict[tuple, float]:
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), **options
    )
    return {(row.doc_id, row.item_id): row.similarity for row in matches_df.collect()}


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(*(words[shift:] for shift in range(5))))


def test_sample_matches_brute_force_comparison(spark, sample_dir):
    shingles_by_item = {
        row["item_id"]: shingles(row["text"]) for row in table(sample_dir, "benchmark")
    }
    shingles_by_doc = {
        row["doc_id"]: shingles(row["text"]) for row in table(sample_dir, "documents")
    }
    expected = {
        (doc_id, item_id)
        for doc_id, doc_shingles in shingles_by_doc.items()
        for item_id, item_shingles in shingles_by_item.items()
        if len(item_shingles & doc_shingles) >= 0.8 * len(item_shingles)
    }
    matches_df = contaminated_documents(spark, sample_dir)
    assert (
        expected
        and {(row.doc_id, row.item_id) for row in matches_df.collect()} == expected
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )


def test_detects_items_of_any_length_at_any_offset(spark):
    items = [
        (n, generate_text(n, n)) for n in (3, 4, 5, 7, 10, 11, 14, 23, 40, 77, 130, 900)
    ]
    items += [(1, "Unique"), (2, "rare pair")]
    offsets = [0, 1, 2, 3, 4090, 4095, 8191]
    rows = [
        (
            10 * item_id + n,
            f"{'pad ' * offset}{text.upper().replace(' ', ',  ')}{' pad' * n}",
        )
        for item_id, text in items
        for n, offset in enumerate(offsets)
    ]
    assert get_match_similarities(spark, rows, items) == {
        (doc_id, doc_id // 10): 1 for doc_id, _ in rows
    }


def test_detects_partial_and_edited_copies_at_or_above_threshold_across_passes(spark):
    words = generate_text(1, 54).split()
    passages = {
        1: words[:44],
        2: words[10:],
        3: [*words[:30], "edited", *words[31:]],
        4: [*words[:8], "inserted", *words[8:]],
        5: words[:43],
        6: sorted(words),
    }
    rows = [
        (n, f"{generate_text(10 + n, 33)} {' '.join(passage)} and so on")
        for n, passage in passages.items()
    ]
    expected = {(1, 0): 0.8, (2, 0): 0.8, (3, 0): 0.9, (4, 0): 0.92}
    assert (
        get_match_similarities(spark, rows, [(0, " ".join(words))], max_index_rows=600)
        == expected
    )


def test_downweights_instruction_shared_by_all_items(spark):
    instruction = generate_text(1, 45)
    items = [(n, f"{instruction} {generate_text(100 + n, 9)}") for n in range(30)]
    assert get_match_similarities(
        spark, [(1, instruction), (2, items[7][1])], items
    ) == {(2, 7): 1}


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    leaked_text = generate_text(1, 30)
    items = [(1, None), (2, " ?! "), (None, leaked_text), (None, leaked_text)]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(2, 40)),
        *[(20, generate_text(3, 40))] * 2,
    ]
    df = with_conflicting_columns(
        documents(
            spark, [*clean_rows, (None, leaked_text), *[(20, f"So: {leaked_text}")] * 2]
        )
    )
    decontaminated_df = drop_contaminated(
        df, with_conflicting_columns(benchmark(spark, items))
    )
    assert collect_ids_and_texts(decontaminated_df) == sorted(clean_rows, key=repr)


def test_empty_inputs_return_no_matches(spark):
    assert get_match_similarities(spark, [], [(1, generate_text(1, 20))]) == {}
    assert get_match_similarities(spark, [(1, generate_text(1, 20))], []) == {}


@pytest.mark.parametrize("stride", [1, 4])
def test_window_fingerprints_match_reference_simhash(spark, stride):
    specs = [spec for spec in decontamination._WINDOW_SPECS if spec.stride == stride]
    # The repeated trailing words push the bit counters to their maximum values.
    df = spark.range(1).select(
        F.expr("transform(sequence(id, 250), n -> xxhash64(least(n, 140))) AS words")
    )
    word_hashes = df.first().words
    windows_df = decontamination._build_keyed_windows(df, specs).select(
        "size", "start", "fingerprint"
    )

    def compute_simhash(window: list[int]) -> int:
        return sum(
            1 << b
            for b in range(64)
            if 2 * sum(w >> b & 1 for w in window) > len(window)
        )

    assert {
        (size, start, fingerprint % 2**64)
        for size, start, fingerprint in windows_df.collect()
    } == {
        (spec.size, start, compute_simhash(word_hashes[start : start + spec.size]))
        for spec in specs
        for start in range(0, len(word_hashes) - spec.size + 1, stride)
    }


def test_generated_code_stays_below_jit_method_size_limit(spark, capsys):
    df = documents(spark, [(1, generate_text(1, 50))])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        find_contamination(df, benchmark(spark, [(1, generate_text(1, 50))])).explain(
            "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 7500
    )
