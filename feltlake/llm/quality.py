"""Quality filtering by weak supervision, using built-in Spark functions.

Each rule labels a document good or bad, or abstains. No ground truth is needed:
expectation-maximisation (Dawid and Skene, 1979) estimates each rule's accuracy on good and bad
documents from the agreement between rules. Documents are scored by posterior probability, so a
single outlying statistic does not cause a rejection.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feltlake.llm.expressions import (
    let,
    logistic,
    clean_text,
    shingle_hashes,
    word_hashes,
)
from feltlake.llm.rows import ROW_KEY, row_key_columns, drop_rejected
from feltlake.plans.scratch import spill

GOOD, ABSTAIN, BAD = 1, 0, -1

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEAT_WINDOW = 5
# The most common function words in English, German, French and Spanish.
_FUNCTION_WORDS = (
    "the of and to a in is that it with "
    "der die und den das von zu mit "
    "de la le et les des un "
    "que el en y los del"
).split()

_MAX_ITERATIONS = 200
# Rules are correlated, so cap the estimated accuracy of any single rule.
_MAX_ACCURACY = 0.99


class QualityRule(NamedTuple):
    """Two SQL predicates on :func:`compute_text_statistics` columns. Abstains if neither holds."""

    good: str
    bad: str


RULES = {
    "length": QualityRule("n_words >= 50", "n_words < 10"),
    "word_length": QualityRule(
        "word_chars BETWEEN 3 * n_words AND 8 * n_words",
        "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    ),
    "symbols": QualityRule("n_symbols < 0.03 * n_words", "n_symbols > 0.15 * n_words"),
    "letters": QualityRule(
        "n_letters > 0.92 * word_chars", "n_letters < 0.75 * word_chars"
    ),
    "plain_words": QualityRule(
        "n_odd_words < 0.1 * n_words", "n_odd_words > 0.25 * n_words"
    ),
    "capitals": QualityRule(
        "n_capitals < 0.15 * n_letters", "n_capitals > 0.5 * n_letters"
    ),
    "function_words": QualityRule(
        "n_function_words > 0.08 * n_words",
        "n_words >= 30 AND n_function_words < 0.04 * n_words",
    ),
    "variety": QualityRule(
        "n_distinct_words > pow(n_words, 0.9)", "n_distinct_words < pow(n_words, 0.8)"
    ),
    "stutter": QualityRule(
        "n_echo_words < 0.06 * n_words", "n_echo_words > 0.2 * n_words"
    ),
    "repeated_phrases": QualityRule(
        "n_repeat_words < 0.05 * n_words", "n_repeat_words > 0.2 * n_words"
    ),
    "repeated_lines": QualityRule(
        "n_lines > 2 AND n_dup_lines = 0", "n_dup_lines > 0.3 * n_lines"
    ),
}


class RuleAccuracy(NamedTuple):
    """The accuracy of a rule's votes on good documents and on bad documents."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return a vote's contribution to the log-odds that a document is good."""
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad) if vote == BAD else 0.0


# Priors: most documents are good, and a rule rarely rejects a good document but detects only some
# kinds of bad ones. The priors carry the weight of _PRIOR_PSEUDOCOUNT documents.
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_ACCURACY = RuleAccuracy(0.97, 0.4)
_PRIOR_PSEUDOCOUNT = 10


class LabelModel(NamedTuple):
    """The fraction of good documents and the accuracy of each rule."""

    share_good: float
    accuracies: Sequence[RuleAccuracy]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.share_good / (1 - self.share_good))

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document with these votes is good."""
        evidence = sum(map(RuleAccuracy.evidence, self.accuracies, votes))
        return 1 / (1 + math.exp(-self.prior_log_odds - evidence))


def score_quality(
    documents: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Add ``base_failed``, ``votes``, ``quality`` and ``kept`` to :func:`compute_text_statistics`.

    ``quality`` is the probability that a document is good; ``kept`` requires at least
    ``min_quality``. Regardless of the votes, a text fails if it has fewer than 10 words or more than
    20% of its words are in repeated phrases, so null and empty texts fail. Every row is scored,
    regardless of its ``doc_id``. Long texts are not truncated, and duplicate rows get the same
    result. Other columns are not read, and empty input produces empty output.

    The model is fitted on the number of distinct texts per vote pattern, so a large group of
    duplicates cannot bias it, and at most ``3 ** len(rules)`` counts are collected to the driver.
    """
    vote_columns = [
        F.when(F.expr(rule.bad), BAD)
        .when(F.expr(rule.good), GOOD)
        .otherwise(ABSTAIN)
        .alias(name)
        for name, rule in rules.items()
    ]
    votes_df = spill(compute_text_statistics(documents)).select(
        "*",
        F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words").alias(
            "base_failed"
        ),
        F.struct(*vote_columns).alias("votes"),
    )
    pattern_counts = (
        votes_df.groupBy("votes").agg(F.count_distinct("text_hash")).collect()
    )
    model = fit_label_model(
        {tuple(pattern): count for pattern, count in sorted(pattern_counts)}
    )

    evidence = (
        F.lit([accuracy.evidence(v) for v in (BAD, ABSTAIN, GOOD)])[
            F.col("votes")[name] - BAD
        ]
        for name, accuracy in zip(rules, model.accuracies)
    )
    scored_df = votes_df.withColumn(
        "quality", logistic(sum(evidence, F.lit(model.prior_log_odds)))
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_quality)
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return the rows that pass :func:`score_quality`, preserving all input columns."""
    return drop_rejected(
        documents, score_quality(documents, rules, min_quality).filter("NOT kept")
    )


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the counts available to quality rules.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines equal to an earlier
    line. ``n_repeat_words`` counts words covered by a repeated 5-gram. ``n_echo_words`` counts words
    equal to either of the previous two words. ``n_odd_words`` counts words without a normal prose
    ending: a letter or digit, optionally followed by closing quotes or brackets and one punctuation
    mark.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def repeats_recent_word(word: Column, index: Column) -> Column:
        return (word == F.get(words, index - 1)) | (word == F.get(words, index - 2))

    function_word_hashes = [F.xxhash64(F.lit(word)) for word in _FUNCTION_WORDS]
    word_chars = F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))
    prose_ending_pattern = (
        r"[\p{L}\p{M}\p{N}][\p{Pe}\p{Pf}\"']{0,2}[.,;:!?]?[\p{Pe}\p{Pf}\"']{0,2}"
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(
            shingle_hashes(words, _REPEAT_WINDOW), _count_words_in_repeats
        ),
        "n_lines": F.size(lines),
        "n_letters": word_chars - count_matches(r"[^a-z\s\p{L}\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_odd_words": count_matches(rf"[^a-z\s](?!\S)(?<!{prose_ending_pattern})"),
        "n_function_words": F.size(
            F.filter(words, lambda word: word.isin(function_word_hashes))
        ),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_echo_words": F.size(F.filter(words, repeats_recent_word)),
    }
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return (
        documents.select(*row_key_columns(), clean_text("text").alias("text"))
        .withColumn("words", word_hashes(text, _WORD_PATTERN))
        .withColumn(
            "lines", F.transform(non_blank_lines, lambda line: F.xxhash64(line))
        )
        .select(
            *ROW_KEY,
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
    )


def fit_label_model(pattern_counts: Mapping[tuple[int, ...], int]) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern."""
    n_rules = max(map(len, pattern_counts), default=0)
    model = LabelModel(_PRIOR_GOOD_FRACTION, [_PRIOR_ACCURACY] * n_rules)
    for _ in range(_MAX_ITERATIONS):
        good_counts = {
            votes: count * model.posterior(votes)
            for votes, count in pattern_counts.items()
        }
        bad_counts = {
            votes: count - good_counts[votes] for votes, count in pattern_counts.items()
        }
        good_fraction = _estimate_smoothed_rate(
            sum(good_counts.values()), sum(bad_counts.values()), _PRIOR_GOOD_FRACTION
        )
        converged = abs(good_fraction - model.share_good) < 1e-8
        model = LabelModel(
            good_fraction,
            [
                _estimate_rule_accuracy(i, good_counts, bad_counts)
                for i in range(n_rules)
            ],
        )
        if converged:
            break
    return model


def _estimate_rule_accuracy(
    rule_index: int,
    good_counts: Mapping[tuple, float],
    bad_counts: Mapping[tuple, float],
) -> RuleAccuracy:
    """Estimate a rule's accuracy, clamped so its votes can be uninformative but never inverted."""

    def sum_vote_weights(vote: int, weights: Mapping[tuple, float]) -> float:
        return sum(
            weight for votes, weight in weights.items() if votes[rule_index] == vote
        )

    on_good = _estimate_smoothed_rate(
        sum_vote_weights(GOOD, good_counts),
        sum_vote_weights(BAD, good_counts),
        _PRIOR_ACCURACY.on_good,
    )
    on_bad = _estimate_smoothed_rate(
        sum_vote_weights(BAD, bad_counts),
        sum_vote_weights(GOOD, bad_counts),
        _PRIOR_ACCURACY.on_bad,
    )
    return RuleAccuracy(on_good, max(on_bad, 1 - on_good))


def _estimate_smoothed_rate(successes: float, failures: float, prior: float) -> float:
    rate = (successes + prior * _PRIOR_PSEUDOCOUNT) / (
        successes + failures + _PRIOR_PSEUDOCOUNT
    )
    return min(max(rate, 1 - _MAX_ACCURACY), _MAX_ACCURACY)


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by windows with a duplicate hash. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            return window.hash.isin(
                F.get(sorted_windows, index - 1).hash,
                F.get(sorted_windows, index + 1).hash,
            )

        return F.sort_array(F.filter(sorted_windows, has_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(_REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_newly_covered), F.lit(0), lambda acc, x: acc + x
        )

    indexed_windows = F.transform(
        windows,
        lambda window_hash, i: F.struct(window_hash.alias("hash"), i.alias("start")),
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    starts = let(F.sort_array(indexed_windows), find_duplicate_starts)
    return F.when(has_repeats, let(starts, count_covered_words)).otherwise(0)
