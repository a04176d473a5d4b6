"""Pack documents into training sequences with little padding and no unnecessary splits.

::

    pieces = tokenize_and_chunk(documents, tokenizer_file, eos_token_id)
    sequences = assemble_sequences(pack_pieces(pieces))

Only a histogram of piece lengths is collected to the driver. :mod:`feltlake.llm.cutting_stock`
converts it into packing patterns, and each piece is assigned a slot based on its rank by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feltlake.llm.batches import slice_batches
from feltlake.llm.cutting_stock import PackingPlan, plan_patterns
from feltlake.llm.expressions import clean_text
from feltlake.llm.tokens import TOKEN_ID_DTYPE, TokenEncoder
from feltlake.plans.ordered import add_prefix_sums
from feltlake.plans.scratch import spill

SEQUENCE_LENGTH = 4096

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_RUN_COLUMNS = (
    "shortest",
    "longest",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
)


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each ``text``, append an EOS token, and split it if it exceeds ``sequence_length``.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32).
    Null or empty text produces one piece containing only ``eos_token_id``. Each row is treated as a
    separate document, even if its ``doc_id`` is null or duplicated. Other columns are ignored, and
    empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"json": tokenizer_json}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = worker_state.value
        if "encoder" not in state:
            state["encoder"] = TokenEncoder(state["json"])
        for batch in slice_batches(batches, "text"):
            ids, bounds = state["encoder"].encode(batch["text"])
            ids_with_eos = np.insert(ids, bounds[1:], eos_token_id)
            yield _build_piece_batch(
                batch["doc_id"], ids_with_eos, np.diff(bounds) + 1, sequence_length
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), clean_text("text").alias("text")
    )
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, length_classes: int = 512
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``start`` and ``length``.

    Sequence IDs are consecutive from 0, and pieces are packed contiguously from offset 0. Other
    columns pass through one shuffle, so drop ``ids`` first if only the layout is needed. For
    planning, lengths are rounded up into at most ``length_classes`` buckets: more buckets reduce
    padding but slow down planning. Pieces of equal length are ranked by ``doc_id`` and ``start``.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    materialized = spill(
        unassigned.select(
            F.monotonically_increasing_id().alias("row"), F.struct("*").alias("piece")
        )
    )
    keys = materialized.select("piece.length", "piece.doc_id", "piece.start", "row")
    length_counts = keys.groupBy("length").count().orderBy("length")
    histogram = dict(length_counts.take(sequence_length + 1))
    if not all(length and 0 < length <= sequence_length for length in histogram):
        raise ValueError(f"pieces must have from 1 to {sequence_length} tokens")

    plan = plan_patterns(histogram, sequence_length, length_classes)
    # With at most three patterns per length class, this table does not grow with the input.
    rank_ranges = pieces.sparkSession.createDataFrame(
        _assign_rank_ranges(plan)
    ).withColumn("length", F.explode(F.sequence("shortest", "longest")))
    ranked, _ = add_prefix_sums(keys, keys.columns, rank=F.lit(1))
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    assignments = (
        ranked.join(F.broadcast(rank_ranges), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
    )
    packed = materialized.join(assignments.hint("shuffle_hash"), "row")
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed_pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` and the ``pieces`` layout.

    ``ids`` is padded with ``pad_id`` unless ``n_tokens`` is a power of two.
    """
    piece = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    n_pad = F.when(
        F.bit_count("n_tokens") > 1, sequence_length - F.col("n_tokens")
    ).otherwise(0)
    padding = F.repeat(
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), n_pad.cast("int")
    )
    ids_hex = F.array_join(F.transform("pieces.ids", lambda ids: F.hex(ids)), "")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.unhex(F.concat(ids_hex, padding)).alias("ids"),
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_tokens // sequence_length)
    doc_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
    start = (
        np.arange(len(doc_idx)) - (n_pieces.cumsum() - n_pieces)[doc_idx]
    ) * sequence_length
    length = np.minimum(doc_tokens[doc_idx] - start, sequence_length)
    byte_offsets = (np.append(0, length.cumsum()) * TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )


def _assign_rank_ranges(plan: PackingPlan) -> pa.Table:
    """Assign rank ranges to the patterns with slots for each length class, shortest class first."""
    slots_by_class = [[] for _ in plan.sizes]
    first_sequence = 0
    for pattern, n_sequences in plan.patterns:
        for class_idx in np.flatnonzero(pattern):
            slots_by_class[class_idx].append(
                (pattern[class_idx], n_sequences, first_sequence)
            )
        first_sequence += n_sequences

    ranges, rank = [], 0
    for prev_size, size, class_slots in zip(
        [0, *plan.sizes], plan.sizes, slots_by_class
    ):
        for n_slots, n_sequences, first_sequence in class_slots:
            ranges.append(
                (
                    prev_size + 1,
                    size,
                    rank,
                    rank + n_slots * n_sequences,
                    n_slots,
                    first_sequence,
                )
            )
            rank += n_slots * n_sequences
    columns = np.array(ranges, np.int64).reshape(-1, len(_RUN_COLUMNS)).T
    return pa.table(dict(zip(_RUN_COLUMNS, columns)))
