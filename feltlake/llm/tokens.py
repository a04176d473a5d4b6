"""Encode batches of texts as token ids."""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feltlake.llm.batches import (
    build_translation_table,
    split_words,
    get_string_buffers,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_WHITESPACE_SPLIT_TABLE = build_translation_table(
    lambda char: not char.isspace(), lower=False
)
_WHITESPACE_PROBE = " It's  one,\ttwo\n\n3 4\r\n(five)\x0b\x0c- - é "
_MAX_CACHE_BYTES = 48 << 20
# Uncached words are encoded in batches of this size, as one string with a rare separator after each.
_WORDS_PER_CALL = 256
_SEPARATOR = " \x7f "


class TokenEncoder:
    """Runs a tokenizer, serialized in the ``tokenizers`` JSON format, on a single worker.

    A tokenizer that drops whitespace encodes a word the same way in any context. In that case each
    distinct word is encoded once and cached, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Spark allocates only one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_binary())
        self._separator = self._ids(_SEPARATOR)
        per_word_ids = [
            token for word in _WHITESPACE_PROBE.split() for token in self._ids(word)
        ]
        self._drops_white_space = self._ids(_WHITESPACE_PROBE) == per_word_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        if self._drops_white_space:
            words = split_words(texts, _WHITESPACE_SPLIT_TABLE)
            data, offsets = get_string_buffers(
                self._encode_words(words.vocabulary).take(words.ids)
            )
            offsets = offsets[words.bounds]
        else:
            data, offsets = get_string_buffers(self._encode_apart(texts.to_pylist()))
        return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize

    def _encode_words(self, vocabulary: pa.Array) -> pa.Array:
        # Look up cached words in the vocabulary, not the reverse, to build the smaller hash table.
        vocab_indices = np.array(pc.index_in(self._words, vocabulary).fill_null(-1))
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        batches = np.array_split(
            np.array(new_words), len(new_words) // _WORDS_PER_CALL + 1
        )
        word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_together, batches)]
        )
        if self._words.nbytes + new_words.nbytes + word_ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode_together(self, words: Sequence[str]) -> pa.Array:
        """Encode all words in one call, or individually if the separator id cannot delimit them."""
        ids = np.array(self._ids(_SEPARATOR.join([*words, ""])), TOKEN_ID_DTYPE)
        word_ends = np.flatnonzero(np.isin(ids, self._separator))
        if len(word_ends) != len(words):
            return self._encode_apart(words)
        return _to_binary_array(
            np.delete(ids, word_ends), word_ends - np.arange(len(word_ends))
        )

    def _encode_apart(self, texts: Sequence[str]) -> pa.Array:
        ids = [np.array(self._ids(text), TOKEN_ID_DTYPE) for text in texts]
        return _to_binary_array(
            b"".join(ids), np.cumsum(list(map(len, ids)), dtype=np.int64)
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _to_binary_array(ids: np.ndarray | bytes, end_offsets: np.ndarray) -> pa.Array:
    """Split the token ids at ``end_offsets`` and pack each slice into one binary value."""
    buffers = map(
        pa.py_buffer, (np.append(0, end_offsets) * TOKEN_ID_DTYPE.itemsize, ids)
    )
    return pa.Array.from_buffers(pa.large_binary(), len(end_offsets), [None, *buffers])
