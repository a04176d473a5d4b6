"""Tests for token preservation, packing efficiency and the cutting-stock solver."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feltlake.llm.cutting_stock import plan_patterns, solve_relaxation
from feltlake.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from feltlake.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE, packed_pieces
from feltlake.llm.tokens import TOKEN_ID_DTYPE, TokenEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(
    texts: list[str | None], name: str = TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def get_sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return each sequence's length, asserting that sequence IDs and offsets are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_packing_covers_each_token_once_and_fills_sequences(spark, sample_dir):
    pieces = collect_rows(packed_pieces(spark, sample_dir))
    rows = table(sample_dir, "documents")
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        pieces_by_doc[piece["doc_id"]].append(piece)

    for row, ids in zip(rows, encode_texts([row["text"] for row in rows])):
        ids = np.array([*ids, EOS_TOKEN_ID], TOKEN_ID_DTYPE)
        start = 0
        for piece in pieces_by_doc[row["doc_id"]]:
            assert (piece["start"], piece["doc_tokens"]) == (start, len(ids))
            assert piece["ids_crc32"] == zlib.crc32(
                ids[start : start + piece["length"]]
            )
            start += piece["length"]
        assert start == len(ids)
        assert len(pieces_by_doc[row["doc_id"]]) == -(-len(ids) // 4096)
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 4096
    assert sum(lengths) > 0.99 * 4096 * len(lengths)


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (20, "twice"), (20, "twice")]
    rows += [
        (21, generate_text(1, 3000)),
        *((100 + n, "a copy of one text") for n in range(200)),
    ]
    pieces_df = tokenize_and_chunk(
        with_conflicting_columns(documents(spark, rows)),
        get_tokenizer_path(),
        EOS_TOKEN_ID,
        64,
    )
    packed_df = pack_pieces(pieces_df, 64, length_classes=4)

    unpacked_pieces = Counter()
    for sequence in collect_rows(assemble_sequences(packed_df, 64, pad_id=7)):
        ids, n_tokens = (
            np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE).tolist(),
            sequence["n_tokens"],
        )
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (64 - n_tokens)
        )
        for piece in sequence["pieces"]:
            piece_tokens = ids[piece["offset"] :][: piece["length"]]
            unpacked_pieces[piece["doc_id"], piece["start"], *piece_tokens] += 1
    assert unpacked_pieces == Counter(
        (doc_id, start, *[*ids, EOS_TOKEN_ID][start : start + 64])
        for (doc_id, _), ids in zip(rows, encode_texts([text for _, text in rows]))
        for start in range(0, len(ids) + 1, 64)
    )


def test_empty_input_produces_no_sequences(spark):
    pieces_df = tokenize_and_chunk(
        documents(spark, []), get_tokenizer_path(), EOS_TOKEN_ID
    )
    assert assemble_sequences(pack_pieces(pieces_df)).collect() == []


def test_rejects_piece_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="from 1 to 8 tokens"):
        pack_pieces(spark.sql("SELECT 1L AS doc_id, 0L AS start, 9L AS length"), 8)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TokenEncoder(tokenizer.to_str())
    fragments = st.sampled_from(
        ["\x7f", " ", "\n", "\xa0", "'s", "\u0301", "Σ", "<|endoftext|>"]
    )
    fragments |= st.text()

    @settings(max_examples=60, deadline=None, database=None)
    @given(st.lists(st.lists(fragments, max_size=8).map("".join), max_size=4))
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_token_ids_match()


def test_lp_relaxation_matches_textbook_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = 1000 * np.array([211, 395, 610, 97])
    basis, pattern_counts = solve_relaxation(sizes, demand, 100)
    assert pattern_counts.sum() == pytest.approx(452_250)
    assert pattern_counts @ basis == pytest.approx(demand)


def test_column_generation_is_optimal_on_first_fit_decreasing_worst_case():
    billion = 10**9
    histogram = {
        510: 6 * billion,
        270: 6 * billion,
        260: 6 * billion,
        230: 12 * billion,
    }
    assert (
        sum(repeats for _, repeats in plan_patterns(histogram, 1000, 8).patterns)
        == 9 * billion
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**12)), st.integers(1, 20))
def test_patterns_allocate_exactly_one_slot_per_piece(histogram, n_classes):
    sizes, patterns = plan_patterns(histogram, 50, n_classes)
    slots = sum(
        (pattern * repeats for pattern, repeats in patterns), np.zeros_like(sizes)
    )
    for length, count in histogram.items():
        slots[sizes.searchsorted(length)] -= count
    assert not slots.any()
    assert all(
        0 < pattern @ sizes <= 50 and repeats > 0 for pattern, repeats in patterns
    )
