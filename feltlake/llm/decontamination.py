"""Benchmark contamination detection using only built-in Spark functions.

1. Assign each benchmark item a window size based on its length, up to 48 words, and compute a
   SimHash fingerprint for each of its windows.
2. Fingerprint sliding windows of the same sizes over every document.
3. Split the fingerprints into four blocks. Two fingerprints within Hamming distance ``r`` have a
   block within ``r // 4`` (Norouzi et al., 2012), so an equi-join on blocks finds every such pair.
4. Verify the passage around each match against the item using weighted shingle containment.

Windows are generated and probed in the scan stage; only candidate passages are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feltlake.llm.bits import generate_flip_masks
from feltlake.llm.expressions import (
    array_sum,
    let,
    clean_text,
    shingle_hashes,
    word_hashes,
)
from feltlake.llm.rows import ROW_KEY, row_key_columns, drop_rejected
from feltlake.plans.parallel import once, union_by_name
from feltlake.plans.scratch import spill
from feltlake.plans.skew import lookup_join

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_DISTANCE = 7
# About 100 MB in memory.
MAX_INDEX_ROWS = 2_000_000

_WORD_PATTERN = r"[a-z\p{L}\p{M}\p{N}]+"
_BLOCKS, _BLOCK_BITS = 4, 16
# Each long packs sixteen 4-bit counters, so four longs count all 64 bits of up to 15 hashes.
_LANES = 4
_NIBBLE_ONES = 0x1111111111111111
_BYTE_ONES = 0x0101010101010101
# A window is the sum of at most _SPANS spans, each either one or _LONG_SPAN strides long.
_SPANS, _LONG_SPAN = 4, 3
# Long documents are split into overlapping segments to bound the row size.
_SEGMENT_WORDS = 4096
# Item offsets are bucketed by this many words so that nearby matches are verified together.
_GRID_WORDS = 8


class _WindowSpec(NamedTuple):
    """A sliding window of ``size`` words that advances by ``stride`` words."""

    size: int
    stride: int

    def layout(self) -> str:
        """Return a SQL row of size, steps, and each span's table and offset. Table 2 reads as 0."""
        steps = self.size // self.stride
        long_span_steps = steps - steps % _LONG_SPAN
        spans = [f"1, {step}" for step in range(0, long_span_steps, _LONG_SPAN)]
        spans += [f"0, {step}" for step in range(long_span_steps, steps)]
        spans += ["2, 0"] * (_SPANS - len(spans))
        return f"({self.size}, {steps}, {', '.join(spans)})"


_WINDOW_SPECS = [
    *(_WindowSpec(size, 1) for size in (1, 2, 3, 4, 5, 6)),
    *(_WindowSpec(size, 4) for size in (8, 12, 16, 24, 36, 48)),
]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_index_rows: int = MAX_INDEX_ROWS,
) -> DataFrame:
    """Find benchmark items contained in documents.

    Returns one row per matching document and item, with ``doc_id``, ``text_hash``, ``item_id`` and
    ``similarity``.

    Words are case-insensitive runs of letters and digits. ``similarity`` is the fraction of the
    item's shingle weight contained in a single passage; shingles shared by more items weigh less.
    A verbatim excerpt that reaches ``min_similarity`` is always detected. An edited copy is
    detected if one of its windows is within Hamming distance ``max_distance`` of an item window.

    Items shorter than one shingle must match in full, and items with no words never match.
    Duplicate rows in either input produce a single result row, and null ids are preserved. Null or
    empty texts never match, and long texts are not truncated. Other columns are ignored. The result
    is empty if either input is empty.

    The index is broadcast. If it exceeds ``max_index_rows``, it is hash-partitioned into shards of
    about that size and the documents are scanned once per shard.
    """
    items = spill(_build_weighted_items(benchmark, shingle_words, min_similarity))
    window_stats = items.groupBy("size").agg(
        F.max(F.size("words")).alias("longest"),
        F.sum(F.size("words") - F.col("size") + 1).alias("n_windows"),
    )
    stats_by_size = {row["size"]: row for row in window_stats.collect()}
    masks = generate_flip_masks(_BLOCK_BITS, max_distance // _BLOCKS)
    tokenized_docs = documents.select(*row_key_columns(), once(_words()).alias("words"))

    matches = [
        tokenized_docs.limit(0).selectExpr(*ROW_KEY, "0L AS item", "words AS passage")
    ]
    for _, group in groupby(
        (s for s in _WINDOW_SPECS if s.size in stats_by_size), lambda spec: spec.stride
    ):
        specs = list(group)
        max_item_words = max(stats_by_size[spec.size].longest for spec in specs)
        index_rows = (
            sum(stats_by_size[spec.size].n_windows for spec in specs)
            * _BLOCKS
            * len(masks)
        )
        n_shards = -(-index_rows // max_index_rows)
        index, probes = _build_index(items, specs, masks), _build_probes(
            tokenized_docs, specs, max_item_words
        )
        shard_id = F.pmod(F.xxhash64("item", "item_start", "key"), F.lit(n_shards))
        matches += [
            _find_candidate_passages(probes, index.filter(shard_id == n), max_distance)
            for n in range(n_shards)
        ]

    candidates = lookup_join(
        union_by_name(matches).distinct(), items, ["item"], "inner"
    )
    return (
        candidates.select(
            *ROW_KEY,
            "item_id",
            once(_weighted_containment(shingle_words)).alias("similarity"),
        )
        .filter(F.col("similarity") >= min_similarity)
        .groupBy(*ROW_KEY, "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    return drop_rejected(
        documents, spill(find_contamination(documents, benchmark, **options))
    )


def _words() -> Column:
    return word_hashes(F.lower(clean_text("text")), _WORD_PATTERN)


def _build_weighted_items(
    benchmark: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Return each ``item`` with its ``words``, weighted ``shingles`` and window ``size``."""
    items = (
        benchmark.select("item_id", once(_words()).alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "words"))
    )
    hashes = shingle_hashes(F.col("words"), shingle_words)
    item_hashes = items.select("item", F.explode(hashes).alias("hash"))
    weights = item_hashes.groupBy("hash").agg(
        (1 / (1 + F.log(F.count_distinct("item")))).alias("weight")
    )
    by_weight_desc = F.sort_array(F.collect_list(F.struct("weight", "hash")), asc=False)
    shingles = (
        lookup_join(item_hashes, weights, ["hash"])
        .groupBy("item")
        .agg(by_weight_desc.alias("shingles"))
    )

    # Pick the largest window guaranteed to fit in the shortest excerpt that can reach the threshold.
    n_required = _count_required_shingles(F.col("shingles.weight"), min_similarity)
    min_match_words = F.least(n_required + shingle_words - 1, F.size("words"))
    eligible_sizes = (
        F.when(F.col("shortest") >= s.size + s.stride - 1, s.size)
        for s in _WINDOW_SPECS
    )
    return (
        items.join(shingles, "item")
        .withColumn("shortest", min_match_words)
        .withColumn("size", F.greatest(F.lit(1), *eligible_sizes))
    )


def _count_required_shingles(weights: Column, min_similarity: float) -> Column:
    """Count the leading weights needed to reach ``min_similarity`` of the total weight."""

    def make_state(count: Column, remaining_weight: Column) -> Column:
        return F.struct(count.alias("n"), remaining_weight.alias("missing"))

    return F.aggregate(
        weights,
        make_state(F.lit(0), array_sum(weights) * (min_similarity - 1e-9)),
        lambda acc, weight: make_state(
            acc.n + (acc.missing > 0).cast("int"), acc.missing - weight
        ),
    ).n


def _build_index(
    items: DataFrame, specs: Sequence[_WindowSpec], masks: list[int]
) -> DataFrame:
    """Index every item window under each join ``key`` that a near match could have."""
    shifted = items.select(
        "*", F.explode(F.lit(list(range(specs[0].stride)))).alias("shift")
    )
    shifted = shifted.selectExpr(
        "item",
        "size AS item_size",
        "size(words) AS item_words",
        "shift",
        "slice(words, shift + 1, size(words)) AS words",
    )
    return (
        _build_keyed_windows(shifted, specs)
        .filter("size = item_size")
        .withColumn("mask", F.explode(F.lit(masks)))
        .selectExpr(
            "key ^ mask AS key",
            "fingerprint AS item_fingerprint",
            "item",
            "item_words",
            "shift + start AS item_start",
        )
    )


def _build_probes(
    tokenized_docs: DataFrame, specs: Sequence[_WindowSpec], max_item_words: int
) -> DataFrame:
    """Return the document windows, each with its ``context`` and its ``start`` offset within it."""
    context_margin = 2 * (max_item_words + _GRID_WORDS)
    overlap = specs[-1].size - specs[-1].stride
    segment_starts = (
        f"explode(sequence(0, greatest(size(words) - 1, 0), {_SEGMENT_WORDS})) AS first"
    )
    segments = tokenized_docs.selectExpr("*", segment_starts).selectExpr(
        *ROW_KEY,
        f"least(first, {context_margin}) AS lead",
        f"slice(words, greatest(first - {context_margin}, 0) + 1, {_SEGMENT_WORDS + 2 * context_margin}) AS context",
        f"slice(words, first + 1, {_SEGMENT_WORDS + overlap}) AS words",
    )
    return _build_keyed_windows(segments, specs).withColumn(
        "start", F.expr("lead + start")
    )


def _build_keyed_windows(df: DataFrame, specs: Sequence[_WindowSpec]) -> DataFrame:
    """Compute the ``fingerprint`` of each window of ``words`` and emit one row per block ``key``.

    ``counters`` holds two tables of per-bit counts over the word hashes, one for the short span and
    one for the long span starting at each stride. They are computed once per row and reused for all
    window sizes.
    """
    stride, spans = specs[0].stride, range(_SPANS)
    with_counters = df.select(
        *df.drop("words").columns,
        F.expr(f"int(size(words) DIV {stride}) AS n_steps"),
        let(_short_span_counters(stride), _append_long_span_counters).alias("counters"),
    )
    layouts = ", ".join(spec.layout() for spec in specs)
    fields = ", ".join(f"table_{s}, place_{s}" for s in spans)
    offsets = (
        f"(table_{s} * n_steps + step + place_{s}) * {_LANES} AS at_{s}" for s in spans
    )
    counts = (
        f"coalesce(get(counters, at_{s} | {lane}), 0) AS count_{s}_{lane}"
        for s, lane in product(spans, range(_LANES))
    )

    def majority_bit_sql(bit: int) -> str:
        """Build the majority vote for ``bit`` of each byte, widening counters to bytes to sum them."""
        nibble, lane = divmod(bit, _LANES)
        votes = " + ".join(
            _bit_field_sql(f"count_{s}_{lane}", 4 * nibble, 15 * _BYTE_ONES)
            for s in spans
        )
        return f"shiftleft({_bit_field_sql(f'{votes} + bias', 6, _BYTE_ONES)}, {bit})"

    # With the bias added, a counter reaches 64 if and only if it has a strict majority.
    bias = f"{_BYTE_ONES} * (63 - shiftright(size, 1)) AS bias"
    fingerprint = f"{' | '.join(map(majority_bit_sql, range(8)))} AS fingerprint"
    block_value = (
        f"shiftright(fingerprint, block * {_BLOCK_BITS}) & {2**_BLOCK_BITS - 1}"
    )
    return (
        with_counters.selectExpr(
            "*", f"inline(array({layouts})) AS (size, steps, {fields})"
        )
        .filter("n_steps >= steps")
        .selectExpr("*", "explode(sequence(0, n_steps - steps)) AS step")
        .selectExpr("*", *offsets)
        .selectExpr("*", *counts, bias)
        .selectExpr("*", f"step * {stride} AS start", fingerprint)
        .selectExpr("*", f"explode(sequence(0, {_BLOCKS - 1})) AS block")
        .selectExpr(
            "*",
            f"shiftleft(size * {_BLOCKS} + block, {_BLOCK_BITS}) | ({block_value}) AS key",
        )
    )


def _short_span_counters(stride: int) -> Column:
    """Return a flat array with four longs of packed counters per span of ``stride`` words."""
    span_words = ["get(words, i)", *(f"get(words, i | {k})" for k in range(1, stride))]
    lanes = (
        " + ".join(_bit_field_sql(word, lane, _NIBBLE_ONES) for word in span_words)
        for lane in range(_LANES)
    )
    span_starts = f"sequence(0, size(words) - {stride}, {stride})"
    counters = f"flatten(transform({span_starts}, i -> array({', '.join(lanes)})))"
    return F.expr(f"IF(size(words) >= {stride}, {counters}, NULL)")


def _append_long_span_counters(short: Column) -> Column:
    # Flip the sign bit before and after summing to emulate unsigned addition and avoid overflow.
    sign_bit = F.lit(-(2**63))

    def sum_long_span(counter: Column, i: Column) -> Column:
        next_counters = (
            F.get(short, i + step * _LANES) for step in range(1, _LONG_SPAN)
        )
        return sum(next_counters, counter.bitwiseXOR(sign_bit)).bitwiseXOR(sign_bit)

    return F.concat(short, F.transform(short, sum_long_span))


def _bit_field_sql(value: str, shift: int, mask: int) -> str:
    return f"({f'shiftright({value}, {shift})' if shift else value} & {mask})"


def _find_candidate_passages(
    probes: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    """Return the passage aligned with the item for each match, padded to allow for insertions."""
    margin = f"item_words DIV 4 + {_GRID_WORDS // 2}"
    aligned_start = f"start - item_start - pmod(start - item_start, {_GRID_WORDS})"
    passage_start = f"int(greatest({aligned_start} - ({margin}), 0))"
    length = f"int(item_words + 2 * ({margin}) + {_GRID_WORDS})"
    return (
        probes.join(F.broadcast(index), "key")
        .filter(F.expr("bit_count(fingerprint ^ item_fingerprint)") <= max_distance)
        .selectExpr(
            *ROW_KEY,
            "item",
            f"slice(context, {passage_start} + 1, {length}) AS passage",
        )
    )


def _weighted_containment(shingle_words: int) -> Column:
    """Return the weighted fraction of an item's ``shingles`` contained in ``passage``."""
    passage, words = F.col("passage"), F.col("words")

    def compute_containment(passage_hashes: Column) -> Column:
        matched = F.filter(
            "shingles", lambda shingle: F.array_contains(passage_hashes, shingle.hash)
        )
        return F.round(
            array_sum(matched.weight) / array_sum(F.col("shingles.weight")), 9
        )

    exact_matches = F.filter(
        passage, lambda _, i: F.slice(passage, i + 1, F.size(words)) == words
    )
    containment = let(shingle_hashes(passage, shingle_words), compute_containment)
    return F.when(F.size(words) >= shingle_words, containment).otherwise(
        F.signum(F.size(exact_matches))
    )
