"""Cached tokenization that avoids re-encoding repeated words within a task.

Byte-level BPE never merges across the space that starts a word, so texts can be split there into
chunks (a word with its trailing punctuation and whitespace). Most chunks are duplicates.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.batches import (
    MIB,
    binary_array,
    concat_lists_by_group,
    list_array,
    lengths_to_offsets,
    get_offsets_and_bytes,
)

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0xC2,
    0xE1,
    0xE2,
    0xE3,
]
_IS_WORD_START_BYTE = ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)

_MAX_CACHE_BYTES = 32 * MIB
_CHUNKS_PER_RUN = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder) / name


class ChunkEncoder:
    """Encodes texts as lists of token ids, calling `encode` only for uncached chunks.

    `encode` returns the concatenated token ids of several texts. `token_bytes` holds the byte
    length of each token, indexed by id.
    """

    def __init__(
        self, encode: Callable[[list[str]], np.ndarray], token_bytes: np.ndarray
    ):
        self._encode = encode
        self._token_bytes = token_bytes
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        text_offsets, data = get_offsets_and_bytes(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = binary_array(chunk_offsets, data).dictionary_encode()
        chunk_token_ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return concat_lists_by_group(
            chunk_token_ids, np.searchsorted(chunk_offsets, text_offsets)
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Build the hash table on the block's chunks (the smaller side) and probe with the cache.
        matches = pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_cache_miss = cache_indices < 0
        if is_cache_miss.any():
            new_chunks = distinct_chunks.filter(is_cache_miss)
            cache_indices[is_cache_miss] = len(self._chunks) + np.arange(
                len(new_chunks)
            )
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._ids = pa.concat_arrays([self._ids, self._encode_chunks(new_chunks)])
        return self._ids.take(cache_indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks in concatenated runs, which is cheaper than one at a time.

        A chunk can only extend a run if it begins with a space followed by a word.
        """
        offsets, data = get_offsets_and_bytes(chunks)
        is_run_start = ~_word_start_mask(data)[offsets]
        is_run_start[::_CHUNKS_PER_RUN] = True
        ids = self._encode(
            binary_array(offsets[is_run_start], data).cast(pa.string()).to_pylist()
        )
        return list_array(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` that marks each space followed by a word."""
    is_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_start[spaces] = _IS_WORD_START_BYTE[data[spaces + 1]]
    return is_start
