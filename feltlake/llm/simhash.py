"""Near-duplicate detection by SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``r`` only if some value is within ``ceil(r / 2)`` bits
of both. Each distinct fingerprint therefore emits all variants in that Hamming ball, and those that
share a variant are compared. Fingerprints are deduplicated first, which bounds each bucket by the
size of a ball: 65 fingerprints for a distance of 2, regardless of the corpus.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feltlake.llm.batches import map_texts
from feltlake.llm.bits import generate_flip_masks
from feltlake.llm.rows import ROW_KEY, join_verdicts, row_key_columns, drop_rejected
from feltlake.plans.graphs import connected_components
from feltlake.plans.scratch import spill
from feltlake.plans.skew import first_per_key, lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def simhash_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints at most ``max_distance`` bits apart.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the smallest ``doc_id`` in
    the connected component) and ``is_first`` (whether the row ranks first in it) for each row.
    Words are split on ASCII whitespace, and A to Z are lowercased. A text with too few words forms
    a single shingle; one with no words has fingerprint 0. Duplicate rows get identical results. A
    row with a null ``doc_id`` is linked normally and ranks last; a component of only such rows has
    a null ``component_id``. Tied bits resolve to 0, and long texts are not truncated. Other columns
    are ignored, and empty input produces empty output.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [[fingerprint(text, shingle_words) for text in encoded]]

    texts = documents.select(*row_key_columns(), "text")
    fingerprints = spill(
        map_texts(texts, "text", compute_fingerprints, "fingerprint bigint")
    )
    roots = connected_components(find_near_duplicate_edges(fingerprints, max_distance))
    clustered = lookup_join(
        fingerprints, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    clustered = clustered.withColumn("root", F.coalesce("root", "fingerprint"))

    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), *ROW_KEY)
    representatives = clustered.groupBy("root").agg(F.min(sort_key).alias("first"))
    return lookup_join(clustered, representatives, ["root"]).select(
        *fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per :func:`simhash_components` cluster, preserving all columns.

    Keeps the row with the smallest ``doc_id``. If that row has duplicates, only one copy is kept.
    """
    duplicates = spill(
        simhash_components(documents, shingle_words, max_distance)
        .groupBy(*ROW_KEY, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    unique_rows = drop_rejected(documents, duplicates)
    tied_keys = duplicates.filter("is_first")
    if not tied_keys.count():
        return unique_rows
    tied_rows = join_verdicts(documents, tied_keys, "semi").select(
        *row_key_columns(), F.struct("*").alias("row")
    )
    return unique_rows.union(
        first_per_key(tied_rows, ROW_KEY, [F.to_json("row")]).select("row.*")
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return enough edges to connect all ``fingerprint`` pairs within ``max_distance`` bits.

    Fingerprints that share a variant are each linked to the one nearest that variant, if it is
    within ``max_distance``. When the variant is a midpoint of a near-duplicate pair, the nearest
    fingerprint is within ``max_distance`` of both, so connectivity is preserved.
    """
    masks = F.lit(generate_flip_masks(64, (max_distance + 1) // 2)).cast(
        "array<bigint>"
    )
    variants = (
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(masks).alias("flips"))
        .selectExpr("fingerprint ^ flips AS variant", "flips")
    )
    variant_window = Window.partitionBy("variant").orderBy(
        F.bit_count("flips"), "flips"
    )
    running_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        variants.withColumn("nearest", F.first("flips").over(running_window))
        .filter("flips != nearest")
        .selectExpr("variant ^ flips AS one", "variant ^ nearest AS other")
        .selectExpr("least(one, other) AS low", "greatest(one, other) AS high")
        .distinct()
        .filter(F.expr("bit_count(low ^ high)") <= max_distance)
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed long: the bitwise majority of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    majority = np.packbits(2 * bit_counts > len(words) - shingle_size + 1)
    return int.from_bytes(majority.tobytes(), "little", signed=True)
