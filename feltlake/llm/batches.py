"""Vectorized text processing over partitions, in Arrow batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feltlake.llm.expressions import clean_text

_SLICE_BYTES = 4 << 20
_SPACE = ord(" ")


def build_translation_table(
    is_word_char: Callable[[bytes], bool], lower: bool = True
) -> bytes:
    """Build a ``bytes.translate`` table that maps non-word ASCII characters to spaces."""
    table = bytes(
        b if b > 127 or is_word_char(bytes([b])) else _SPACE for b in range(256)
    )
    return table.lower() if lower else table


ALPHANUMERIC_TABLE = build_translation_table(bytes.isalnum)


class WordBatch(NamedTuple):
    """A batch of tokenized texts. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``.

    ``ids`` holds each word's index into ``vocabulary``, and ``starts`` holds its byte offset in
    the data returned by :func:`get_string_buffers`.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


def map_texts(
    df: DataFrame, column: str, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Replace a text column with the columns in ``schema``, passing all other columns through.

    ``func`` receives an array of non-null texts and returns one sequence per new column.
    """
    passthrough_schema = df.drop(column).schema
    added_schema = StructType.fromDDL(schema)
    output_names = passthrough_schema.names + added_schema.names
    added_types = [to_arrow_type(field.dataType) for field in added_schema]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column):
            added_columns = map(pa.array, func(batch[column]), added_types)
            yield pa.record_batch(
                [*batch.drop_columns([column]).columns, *added_columns], output_names
            )

    cleaned_df = df.withColumn(column, clean_text(column))
    return cleaned_df.mapInArrow(
        process_partition, StructType(passthrough_schema.fields + added_schema.fields)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of a few megabytes of text, plus at most one longer text each."""
    for batch in filter(len, batches):
        _, offsets = get_string_buffers(batch[column])
        _, start_rows, row_counts = np.unique(
            offsets[:-1] // _SLICE_BYTES, True, return_counts=True
        )
        yield from map(batch.slice, start_rows, row_counts)


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array, translation_table: bytes) -> WordBatch:
    """Normalize texts with a table from :func:`build_translation_table` and split on spaces."""
    data, offsets = get_string_buffers(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_word_byte = data != _SPACE
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]

    word_bytes = data[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    buffers = pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, *buffers
    ).dictionary_encode()
    starts = np.flatnonzero(is_word_start)
    return WordBatch(
        words.dictionary, words.indices.to_numpy(), starts, starts.searchsorted(offsets)
    )
