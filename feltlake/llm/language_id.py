"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's training sample. The
phrase count times the logarithm of the sample length estimates the bits needed to encode the text
in that language, and the lowest-cost language is predicted. Phrases are matched with a suffix
automaton.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feltlake.llm.batches import build_translation_table, map_texts
from feltlake.llm.expressions import clean_text
from feltlake.llm.rows import stratified_sample
from feltlake.llm.suffix_automaton import ROOT_STATE, SuffixAutomaton

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_LETTERS_ONLY_TABLE = build_translation_table(bytes.isalpha)
# Texts are split into lanes of this many bytes for vectorized parsing. Phrases never cross lanes.
_LANE_BYTES = 256
_PADDING = 0


class LanguageProfile(NamedTuple):
    """A language's automaton, as (state, byte, next state) rows, and its cost per phrase in bits."""

    name: str
    edges: np.ndarray
    bits_per_phrase: float


def fit_languages(
    labelled: DataFrame, passages_per_language: int = 160, passage_chars: int = 320
) -> list[LanguageProfile]:
    """Fit a profile for every non-null ``lang`` that has a ``text`` containing a letter.

    Each language is fitted on a sample of about ``passages_per_language`` rows, using one passage
    of ``passage_chars`` characters at a hash-derived offset in each. With the defaults, each
    automaton is under 2 MB. ``doc_id`` is used only for sampling.
    """
    text = clean_text("text")
    valid_docs = labelled.select("doc_id", "lang", "text").filter(
        text.rlike(_LETTER_PATTERN)
    )
    start = (
        F.pmod(F.xxhash64(text), F.greatest(F.length(text) - passage_chars, F.lit(1)))
        + 1
    )
    passage = F.substring(text, start, passage_chars).alias("passage")
    sample = stratified_sample(
        valid_docs, F.col("lang"), passages_per_language, "lang", passage
    )
    return [
        _fit_language(name, [_normalize(row.passage) for row in rows])
        for name, rows in groupby(sorted(set(sample.collect())), lambda row: row.lang)
    ]


def identify_languages(
    documents: DataFrame, languages: Sequence[LanguageProfile]
) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and a ``score`` from 0 to 1.

    The score increases with the predicted language's margin in phrase count. Null texts and texts
    with no letters are labelled ``und`` with a score of 0, as are all texts if ``languages`` is
    empty. Ties resolve to the first language. Long texts are not truncated, and duplicate rows are
    processed independently. Other columns are ignored. Empty input produces an empty result.
    """
    names = np.array([language.name for language in languages], object)
    costs = np.array([language.bits_per_phrase for language in languages])

    def identify_batch(texts: pa.Array) -> tuple[Sequence, Sequence]:
        if not languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        weighted_counts = (
            count_phrases(texts.to_pylist(), languages) * costs / costs.mean()
        )
        scores = 1 / np.exp(
            weighted_counts.min(axis=1, keepdims=True) - weighted_counts
        ).sum(axis=1)
        has_letter = np.array(pc.match_substring_regex(texts, _LETTER_PATTERN))
        predictions = np.where(
            has_letter, names[weighted_counts.argmin(axis=1)], UNDETERMINED
        )
        return predictions, scores * has_letter

    texts = documents.select("doc_id", "text")
    return map_texts(texts, "text", identify_batch, "lang_pred string, score double")


def count_phrases(
    texts: Sequence[str], languages: Sequence[LanguageProfile]
) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per language."""
    padded = [
        t + bytes(_LANE_BYTES - len(t) % _LANE_BYTES) for t in map(_normalize, texts)
    ]
    lane_offsets = np.cumsum([0, *map(len, padded[:-1])]) // _LANE_BYTES
    interleaved = (
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, _LANE_BYTES).T.tobytes()
    )
    counts = [
        np.add.reduceat(_count_lane_phrases(interleaved, language.edges), lane_offsets)
        for language in languages
    ]
    return np.column_stack(counts)


def _normalize(text: str) -> bytes:
    """Lowercase and encode as UTF-8, collapsing each run of non-letter ASCII to a single space."""
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY_TABLE).split())


def _fit_language(name: str, passages: list[bytes]) -> LanguageProfile:
    edges = [
        (state, byte, target)
        for state, transitions in enumerate(SuffixAutomaton(passages).edges)
        for byte, target in transitions.items()
    ]
    # A phrase is encoded as either an offset into the sample or one of 256 literal bytes.
    bits_per_phrase = math.log2(sum(map(len, passages)) + 256)
    return LanguageProfile(
        name, np.array(edges, np.int32).reshape(-1, 3), bits_per_phrase
    )


def _count_lane_phrases(interleaved: bytes, edges: np.ndarray) -> np.ndarray:
    """Count phrases per lane. ``interleaved`` holds byte 0 of every lane, then byte 1, and so on."""
    table, byte_to_column, initial_entry = _build_transition_table(edges)
    columns = np.frombuffer(interleaved.translate(byte_to_column), np.uint8).reshape(
        _LANE_BYTES, -1
    )
    entries = np.full(columns.shape[1], initial_entry, np.int32)
    phrase_counts = np.zeros_like(entries)
    for step_columns in columns:
        entries = table.take((entries >> 1) + step_columns)
        phrase_counts += entries & 1
    return phrase_counts


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, bytes, int]:
    """Return the dense transition table, the byte-to-column mapping and the initial entry.

    Each entry is twice the row offset of the next state, plus one if the byte starts a new phrase.
    Only one language is materialized in this form at a time.
    """
    sources, symbols, targets = edges.T
    alphabet = np.flatnonzero(np.bincount(symbols))
    width = len(alphabet) + 2
    last_row = int(targets.max(initial=ROOT_STATE)) + 1
    byte_to_column = np.ones(256, np.uint8)
    byte_to_column[_PADDING], byte_to_column[alphabet] = 0, np.arange(2, width)

    initial_entry = 2 * width * last_row
    fallback_row = np.full(width, initial_entry + 1, np.int32)
    fallback_row[byte_to_column[_PADDING]] = initial_entry
    fallback_row[byte_to_column[symbols[sources == ROOT_STATE]]] = (
        2 * width * targets[sources == ROOT_STATE] + 1
    )
    table = np.tile(fallback_row, last_row + 1)
    table[width * sources + byte_to_column[symbols]] = 2 * width * targets
    return table, byte_to_column.tobytes(), initial_entry
