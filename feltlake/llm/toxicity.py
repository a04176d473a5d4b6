"""Detect toxic passages as maximum-scoring segments of token log-odds.

Words and word stems are scored by the log-odds of toxic versus clean usage, under a Dirichlet prior
(Monroe et al., 2008); all other words incur a small penalty. A single linear scan finds all maximal
segments of a text (Ruzzo and Tompa, 1999). In clean text the top segment score follows an
extreme-value distribution (Karlin and Altschul, 1990), which gives a segment's significance for a
text of that length. A document's score increases with the summed significance of its segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feltlake.llm.batches import (
    ALPHANUMERIC_TABLE,
    WordBatch,
    map_texts,
    split_words,
    get_string_buffers,
)
from feltlake.llm.expressions import (
    array_sum,
    logistic,
    clean_text,
    shingle_hashes,
    word_hashes,
)
from feltlake.llm.rows import stratified_sample
from feltlake.plans.parallel import union_by_name
from feltlake.plans.scratch import scratch_scope, spill
from feltlake.plans.skew import first_per_key

# A word's terms are the full word, marked by a trailing space, and its stems of these lengths.
_STEM_LENGTHS = range(3, 8)
# Pseudocount added to each term, split between the classes in proportion to their size.
_PRIOR_PSEUDOCOUNT = 4.0
# A term is scored by the lower confidence bound of its log-odds, and kept only at odds of 4:1 or
# more. This filters out the short stems that toxic words share with harmless ones.
_CONFIDENCE_Z_SCORE = 2.0
_MIN_LOG_ODDS = math.log(4)
# Penalty applied to every word: 100 harmless words offset one unit of log-odds.
_WORD_PENALTY = 0.01
_N_FOLDS = 4
_SEGMENTS_SCHEMA = (
    "n_words bigint, segments array<struct<start bigint, end bigint, log_odds double>>"
)


class ToxicityModel(NamedTuple):
    """Log-odds of the toxic terms, plus the parameters that map segments to a probability.

    Clean text has ``rate * exp(-decay * s)`` segments per word that score over ``s``. ``intercept``
    and ``slope`` map a document's log sum statistic to the log-odds that it is toxic.
    """

    lexicon: Mapping[str, float]
    rate: float
    decay: float
    intercept: float
    slope: float


class Segment(NamedTuple):
    """A span of words ``first`` to ``last``, with the cumulative score before and after it."""

    first: int
    last: int
    low: float
    high: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 3000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic``), ignoring labels other than 0 or 1.

    Samples about ``rows_per_class`` labels per class, drops near-duplicates, and keeps the
    ``max_terms`` highest-scoring terms. Calibration scores each sampled document with out-of-fold
    terms only. Without toxic examples, nothing is classified as toxic.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sampled_labels = stratified_sample(
        valid_labels, F.col("toxic"), rows_per_class, "doc_id", "toxic"
    )
    min_hash = F.array_min(shingle_hashes(word_hashes(clean_text("text"), r"\S+"), 5))
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    labelled = labelled.withColumn("kin", min_hash)
    deduplicated = first_per_key(labelled, ["kin", "toxic"], ["doc_id", "text"])

    with scratch_scope():
        sample = spill(
            deduplicated.selectExpr(
                "toxic", "weight", "text", f"pmod(kin, {_N_FOLDS}) AS fold"
            )
        )
        *fold_lexicons, lexicon = _fit_lexicons(sample, max_terms)
        folds = (
            _scan(sample.filter(f"fold = {n}"), terms)
            for n, terms in enumerate(fold_lexicons)
        )
        scanned = spill(union_by_name(folds))

        metrics = "n_words", F.size("segments"), array_sum(F.col("segments.log_odds"))
        clean_totals = scanned.filter("toxic = 0").agg(*map(F.sum, metrics)).first()
        # One pseudo-segment keeps the estimates finite. Its decay is 1, as for true log-odds.
        n_words, n_segments, total_score = ((value or 0) + 1 for value in clean_totals)
        rate = n_segments / n_words
        decay = n_segments / total_score
        examples = scanned.select(
            _log_sum_statistic(rate, decay), "toxic", "weight"
        ).collect()
    return ToxicityModel(lexicon, rate, decay, *_fit_logistic(examples))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, max_p_value: float = 0.05
) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability ``score`` and significant ``passages``.

    A passage is ``text[start:end]``, in code points, with its ``log_odds`` and the ``p_value`` of a
    segment scoring that high in clean text of the same length. Null or empty text gets no passages
    and the lowest score. Long texts are not truncated, ties resolve to the shortest segment, and
    duplicate rows are each scored. Other columns are ignored, and empty input produces empty output.
    """

    def with_p_value(segment: Column) -> Column:
        e_value = F.exp(-_neg_log_e_value(segment, model.rate, model.decay))
        return segment.withField("p_value", -F.expm1(-e_value))

    passages = F.filter(
        F.transform("segments", with_p_value), lambda s: s.p_value <= max_p_value
    )
    score = logistic(
        model.intercept + model.slope * _log_sum_statistic(model.rate, model.decay)
    )
    scanned = _scan(documents.select("doc_id", "text"), model.lexicon)
    return scanned.select("doc_id", score.alias("score"), passages.alias("passages"))


def find_maximal_segments(
    positive_words: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Find all maximal-scoring segments with the Ruzzo-Tompa algorithm.

    Takes the position of each positive-scoring word and the cumulative score before and after it.
    """
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier segment with a lower starting score.
    predecessors: list[int] = []
    for position, low, high in positive_words:
        first, prev_idx = position, len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx].low >= low:
                prev_idx = predecessors[prev_idx]
            if prev_idx < 0 or segments[prev_idx].high >= high:
                break
            merge_idx = prev_idx
            first = segments[merge_idx].first
            low = segments[merge_idx].low
            prev_idx = predecessors[merge_idx]
            del segments[merge_idx:], predecessors[merge_idx:]
        segments.append(Segment(first, position, low, high))
        predecessors.append(prev_idx)
    return segments


def _fit_lexicons(sample: DataFrame, max_terms: int) -> list[dict[str, float]]:
    """Fit one toxic-term lexicon per held-out fold, followed by one for the full sample."""
    folds = range(_N_FOLDS + 1)
    count_exprs = {
        f"{name}_{fold}": F.count_if(F.expr(f"toxic = {label} AND fold != {fold}"))
        for label, name in enumerate(("clean", "toxic"))
        for fold in folds
    }
    tokenized = map_texts(sample, "text", _distinct_words, "words array<string>")
    word_counts = spill(
        tokenized.withColumn("word", F.explode("words"))
        .groupBy("word")
        .agg(*(count.alias(name) for name, count in count_exprs.items()))
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
    totals = word_counts.agg(*sum_exprs).fillna(0).first()

    def log_odds_lower_bound(fold: int) -> Column:
        n_toxic = totals[f"toxic_{fold}"] + 1
        n_clean = totals[f"clean_{fold}"] + 1
        toxic = F.col(f"toxic_{fold}") + _PRIOR_PSEUDOCOUNT * n_toxic / (
            n_toxic + n_clean
        )
        clean = F.col(f"clean_{fold}") + _PRIOR_PSEUDOCOUNT * n_clean / (
            n_toxic + n_clean
        )
        std_error = F.sqrt(1 / toxic + 1 / clean)
        return (
            F.log(toxic / n_toxic)
            - F.log(clean / n_clean)
            - _CONFIDENCE_Z_SCORE * std_error
        )

    stems = (F.substring("word", 1, size) for size in _STEM_LENGTHS)
    top_terms = (
        word_counts.withColumn(
            "term", F.explode(F.array_distinct(F.array("word", *stems)))
        )
        .groupBy("term")
        .agg(*sum_exprs)
        .select("term", F.array(*map(log_odds_lower_bound, folds)).alias("scores"))
        .filter(F.array_max("scores") >= _MIN_LOG_ODDS)
        .orderBy(F.array_max("scores").desc(), "term")
        .take(max_terms)
    )
    return [
        {t: s[fold] for t, s in top_terms if s[fold] >= _MIN_LOG_ODDS} for fold in folds
    ]


def _normalize_vocabulary(words: WordBatch) -> pa.Array:
    """Lowercase the vocabulary, trim quotes and similar punctuation, and append a trailing space."""
    trimmed = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), "«»‹›‘’‚“”„…–—¡¿\N{NO-BREAK SPACE}"
    )
    return pc.binary_join_element_wise(trimmed.cast(pa.string()), "", " ")


def _distinct_words(texts: pa.Array) -> list[pa.Array]:
    """Return the distinct words of each text, so repetition cannot inflate a word's count."""
    words = split_words(texts, ALPHANUMERIC_TABLE)
    distinct_ids = [np.unique(ids) for ids in np.split(words.ids, words.bounds[1:-1])]
    offsets = np.cumsum([0, *map(len, distinct_ids)])
    return [
        pa.ListArray.from_arrays(
            offsets, _normalize_vocabulary(words).take(np.concatenate(distinct_ids))
        )
    ]


def _scan(df: DataFrame, lexicon: Mapping[str, float]) -> DataFrame:
    """Replace the ``text`` column with ``n_words`` and all of its maximal ``segments``."""
    terms = pa.array(lexicon.keys(), pa.string())
    weights = np.array([*lexicon.values(), 0.0])

    def scan_batch(texts: pa.Array) -> tuple[np.ndarray, list]:
        words = split_words(texts, ALPHANUMERIC_TABLE)
        normalized = _normalize_vocabulary(words)
        forms = [
            normalized,
            *(pc.utf8_slice_codeunits(normalized, 0, size) for size in _STEM_LENGTHS),
        ]
        vocab_scores = np.max(
            [weights[pc.index_in(form, terms).fill_null(-1)] for form in forms], axis=0
        )
        # Consecutive repeats of a word add no evidence.
        is_run_start = np.diff(words.ids, prepend=-1, append=-1) != 0
        is_run_start[words.bounds] = True
        scores = vocab_scores[words.ids] * is_run_start[:-1] - _WORD_PENALTY

        data, offsets = get_string_buffers(texts)
        continuation_offsets = np.flatnonzero(data >> 6 == 0b10)
        word_byte_lengths = np.diff(get_string_buffers(words.vocabulary)[1])

        def count_code_points(start: int, end: int) -> int:
            return end - start - np.ptp(continuation_offsets.searchsorted([start, end]))

        segments = [[] for _ in range(len(texts))]
        for row in np.unique(
            words.bounds.searchsorted(np.flatnonzero(scores > 0), "right") - 1
        ):
            row_slice = slice(*words.bounds[row : row + 2])
            starts = words.starts[row_slice]
            ids = words.ids[row_slice]
            positions = np.flatnonzero(scores[row_slice] > 0)
            totals = np.append(0, scores[row_slice].cumsum())
            positive_words = zip(
                positions.tolist(),
                totals[positions].tolist(),
                totals[positions + 1].tolist(),
            )
            for first, last, low, high in find_maximal_segments(positive_words):
                byte_span = starts[first], starts[last] + word_byte_lengths[ids[last]]
                segments[row].append(
                    (
                        *(count_code_points(offsets[row], pos) for pos in byte_span),
                        high - low,
                    )
                )
        return np.diff(words.bounds), segments

    return map_texts(df, "text", scan_batch, _SEGMENTS_SCHEMA)


def _neg_log_e_value(segment: Column, rate: float, decay: float) -> Column:
    """Return the negative log of the expected count of such segments in clean text this long."""
    return decay * segment.log_odds - F.log(rate * F.col("n_words"))


def _log_sum_statistic(rate: float, decay: float) -> Column:
    """Return the log-scaled sum statistic over segments with an E-value below 1."""
    normalized_scores = F.transform(
        "segments", lambda s: F.greatest(_neg_log_e_value(s, rate, decay), F.lit(0.0))
    )
    return F.log1p(array_sum(normalized_scores))


def _fit_logistic(examples: list[tuple[float, int, float]]) -> tuple[float, float]:
    """Fit intercept and slope to (feature, label, weight) examples using damped Newton steps."""
    # Two pseudo-observations anchor the sign of the slope, even with very few real examples.
    features, labels, weights = np.array(
        [(0.0, 0, 1.0), (5.0, 1, 1.0), *sorted(examples)]
    ).T
    design_matrix = np.column_stack([np.ones_like(features), features])
    ridge = 0.05 * np.eye(2)
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = design_matrix.T @ (weights * (labels - probs)) - ridge @ coefficients
        hessian = (
            design_matrix.T * (weights * probs * (1 - probs)) @ design_matrix + ridge
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
