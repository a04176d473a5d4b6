"""Tests for SimHash deduplication against a brute-force, all-pairs reference."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from feltlake.llm.queries import near_duplicate_groups
from feltlake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_edges,
    simhash_components,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ids_and_texts,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

MASK_64_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64(' '.join(s).encode(), seed=42).intdigest():064b}"
        for s in shingles
    ]
    bits = ("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int("".join(bits) or "0", 2)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def distance(left: int, right: int) -> int:
    return ((left ^ right) & MASK_64_BITS).bit_count()


def reference_duplicate_groups(texts: dict[int, str]) -> list[dict]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": component_id,
        }
        for doc_id, component_id in find_connected_components(
            fingerprints, edges
        ).items()
    ]


def test_sample_groups_match_all_pairs_reference(spark, sample_dir):
    expected = reference_duplicate_groups(
        {r["doc_id"]: r["text"] for r in table(sample_dir, "documents")}
    )
    assert any(row["doc_id"] != row["component_id"] for row in expected)
    assert_same_rows(near_duplicate_groups(spark, sample_dir), expected)


def test_groups_near_duplicates_transitively(spark):
    words = generate_text(1, 1100).split()
    texts = {n: " ".join(words[n : n + 1000]) for n in range(100)}
    expected = reference_duplicate_groups(texts)
    fingerprints = [int(row["fingerprint"], 16) for row in expected]
    assert any(
        distance(fingerprints[r["doc_id"]], fingerprints[r["component_id"]]) > 2
        for r in expected
    )
    components_df = simhash_components(documents(spark, texts.items())).select(
        "doc_id", "component_id"
    )
    assert dict(components_df.collect()) == {
        row["doc_id"]: row["component_id"] for row in expected
    }


def test_fingerprints_match_reference_for_edge_case_and_long_texts():
    for text in [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "a tie of shingles",
        generate_text(1, 70_000),
    ]:
        assert fingerprint(
            (text or "").encode()
        ) & MASK_64_BITS == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_edges_connect_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    fingerprints = {0, -1, -(2**63)}
    while len(fingerprints) < 120:
        flip_mask = sum(1 << bit for bit in rng.sample(range(12), rng.randint(1, 5)))
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ flip_mask << rng.choice([0, 20, 51])
        )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = find_near_duplicate_edges(fingerprints_df, radius).collect()
    reference_edges = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    ]
    assert all(distance(*edge) <= radius for edge in edges)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, reference_edges
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 4000)
    short_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    expected = [
        (1, None),
        (4, long_text),
        (7, short_text),
        (7, generate_text(4, 50)),
        (None, null_id_text),
    ]
    duplicates = [
        (2, ""),
        (3, " \n"),
        (5, long_text.upper()),
        (6, f"{long_text} more"),
        (None, long_text),
        (7, short_text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicates + expected))
    )
    assert collect_ids_and_texts(deduplicated_df) == sorted(expected, key=repr)


def test_component_id_is_null_when_all_its_doc_ids_are_null(spark):
    components_df = simhash_components(
        documents(spark, [(None, "a b"), (None, "c d"), (5, "C D")])
    )
    actual = {(row.doc_id, row.component_id) for row in components_df.collect()}
    assert actual == {(None, None), (None, 5), (5, 5)}


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
