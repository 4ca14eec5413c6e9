"""Vectorized byte-level BPE encoding and decoding.

Each task concatenates the distinct words of its texts into one linked list of bytes. An inverted
index tracks the positions of every mergeable pair. Merges are applied in rank order, each to all
of its positions in one step, and only the adjacent pairs are looked up again. A word's token ids
do not depend on other words, so the corpus is encoded block by block without a shuffle.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    MIB,
    binary_array,
    list_array,
    map_texts,
    lengths_to_offsets,
    get_offsets_and_bytes,
    find_run_starts,
)
from quotemill.llm.chunks import ChunkEncoder

# Pre-tokenization pattern for the public byte-level rank files; merges stay within a match. The
# letter and digit classes depend on the Unicode version of the installed `regex` package.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONE = -1


class Vocabulary:
    """A trained byte-level BPE vocabulary. Each token's id is its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            ((ranks[token[:split]] << 32) + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        sentinel = (np.iinfo(np.int64).max, _NONE)
        pair_keys, merged_ids = zip(*merges, sentinel)
        self._pairs = np.array(pair_keys, np.int64)
        self._merged = np.array(merged_ids, np.int32)
        self.byte_pairs = self.merged(self.byte_ids[:, None], self.byte_ids)

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair cannot be merged."""
        pair_keys = (left.astype(np.int64) << 32) + right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(self._pairs[indices] == pair_keys, self._merged[indices], _NONE)


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    output_column: str = "token_ids",
    block_bytes: int = 10 * MIB,
) -> DataFrame:
    """Add a column with the token ids of each text, without truncation or special tokens.

    Null and empty texts produce an empty array. Rows are encoded independently, including
    duplicates, and empty input produces empty output. Other columns are preserved; an existing
    `output_column` is replaced.
    """
    token_ids = map_texts(
        text_column, build_text_encoder(vocabulary), "array<int>", block_bytes
    )
    return documents.withColumn(output_column, token_ids)


def decode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode token ids into a column that is binary because tokens may split a character.

    A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    Other columns are preserved; an existing `output_column` is replaced.
    """
    tokens = pa.concat_arrays([vocabulary.tokens, pa.nulls(1, pa.binary())])
    unknown_id = len(tokens) - 1

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        token_ids = id_lists.flatten().fill_null(unknown_id).to_numpy().view(np.uint32)
        pieces = tokens.take(np.minimum(token_ids, unknown_id))
        piece_offsets, data = get_offsets_and_bytes(pieces)
        decoded = binary_array(piece_offsets[offsets], data)
        if not pieces.null_count:
            return decoded
        cumulative_nulls = lengths_to_offsets(
            pieces.is_null().to_numpy(zero_copy_only=False)
        )
        return pc.if_else(np.diff(cumulative_nulls[offsets]) == 0, decoded, None)

    return documents.withColumn(
        output_column, decode_batch(F.col(ids_column).cast("array<int>"))
    )


def build_text_encoder(vocabulary: Vocabulary) -> ChunkEncoder:
    """Build an encoder for blocks of texts that runs one merge pass over all uncached words."""

    def encode_texts(texts: list[str]) -> np.ndarray:
        words = chain.from_iterable(map(regex.compile(SPLIT_PATTERN).findall, texts))
        dict_encoded = pa.array(list(words), pa.binary()).dictionary_encode()
        word_token_ids = apply_merges(dict_encoded.dictionary, vocabulary)
        return word_token_ids.take(dict_encoded.indices).flatten().to_numpy()

    return ChunkEncoder(
        encode_texts, np.diff(get_offsets_and_bytes(vocabulary.tokens)[0])
    )


def apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply the BPE merges and return each word's token ids. Words must be non-empty."""
    offsets, data = get_offsets_and_bytes(words)
    # An extra sentinel position holds no token and terminates every word at both ends.
    sentinel = len(data)
    ids = np.append(vocabulary.byte_ids[data], np.int32(_NONE))
    next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_pos = np.arange(-1, sentinel, dtype=np.int32)
    next_pos[offsets[1:] - 1] = next_pos[sentinel] = prev_pos[offsets[:-1]] = sentinel

    # Skip merging for words that are already in the vocabulary.
    word_ids = pc.index_in(words, vocabulary.tokens).fill_null(_NONE).to_numpy()
    ids[:sentinel][np.repeat(word_ids != _NONE, np.diff(offsets))] = _NONE
    ids[offsets[:-1][word_ids != _NONE]] = word_ids[word_ids != _NONE]

    initial_ranks = vocabulary.byte_pairs[data[:-1], data[1:]]
    pair_starts = np.flatnonzero(
        (ids[next_pos[:-2]] != _NONE) & (initial_ranks != _NONE)
    ).astype(np.int32)
    index = _PairIndex(sentinel + 1)
    index.post(pair_starts, initial_ranks[pair_starts])
    for rank, positions in index.in_rank_order():
        left = _drop_overlapping_pairs(positions, next_pos)
        right = next_pos[left]
        ids[left], ids[right] = rank, _NONE
        index.withdraw(right)
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        affected = np.concatenate([prev_pos[left], left])
        index.post(affected, vocabulary.merged(ids[affected], ids[next_pos[affected]]))
    has_token = ids != _NONE
    return list_array(lengths_to_offsets(has_token)[offsets], ids[has_token])


class _PairIndex:
    """Inverted index from merge rank to pair start positions. Stale entries are skipped on read."""

    def __init__(self, size: int):
        self._rank_at = np.full(size, _NONE, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []

    def post(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._rank_at[positions] = ranks
        order = np.flatnonzero(ranks != _NONE)
        order = order[ranks[order].argsort()]
        positions, ranks = positions[order], ranks[order]
        for start, stop in pairwise([*find_run_starts(ranks).tolist(), len(ranks)]):
            rank = int(ranks[start])
            if rank not in self._postings:
                heapq.heappush(self._due, rank)
            self._postings.setdefault(rank, []).append(positions[start:stop])

    def withdraw(self, positions: np.ndarray) -> None:
        self._rank_at[positions] = _NONE

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank with its sorted positions until no pairs remain."""
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.concatenate(self._postings.pop(rank))
            positions = np.sort(positions[self._rank_at[positions] == rank])
            if len(positions):
                yield rank, positions[find_run_starts(positions)]


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in runs of overlapping pairs such as "aaaaa"."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_start) % 2 == 0]
