"""Vectorized shingling and SuperMinHash signatures for batches of texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from quotemill.llm.batches import lengths_to_offsets, find_run_starts, splitmix64

_UNSET = np.iinfo(np.uint64).max
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_ODD_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return sorted 64-bit hashes of each text's distinct shingles of `shingle_words` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words`
    words yields a single shingle, and a text with no words yields none.
    """
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokenized.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    words = words.dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    hashes = hashes[words.indices.to_numpy()[is_word]]
    offsets = lengths_to_offsets(is_word)[tokenized.offsets.to_numpy()].tolist()
    shingles = _hash_ngrams(hashes, shingle_words)
    sets = []
    for start, stop in zip(offsets, offsets[1:]):
        if stop - start < shingle_words:
            sets.append(_hash_ngrams(hashes[start:stop], max(stop - start, 1)))
        else:
            sorted_shingles = np.sort(shingles[start : stop - shingle_words + 1])
            sets.append(sorted_shingles[find_run_starts(sorted_shingles)])
    return sets


def compute_signatures(sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute one signature per set. A slot's collision probability equals the Jaccard index.

    Each element generates its own permutation of the slots, and a value between j and j + 1 for
    the slot at rank j. Each slot keeps its minimum value. This stops one element from dominating
    many slots by chance, which lowers the variance, and lets a set terminate early once a rank
    leaves no slot empty (Ertl, "SuperMinHash"). Values are fixed-point with 32 fractional bits.
    """
    result = np.full((len(sets), num_slots), _UNSET, np.uint64)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    salts = splitmix64(np.arange(num_slots))
    for rank in range(num_slots):
        hashes = splitmix64(elements ^ salts[rank])
        swap_indices = rank + ((hashes >> 32) * (num_slots - rank) >> 32).astype(
            np.int64
        )
        if rank == 0:
            slots = swap_indices
        else:
            # One step of each element's Fisher-Yates shuffle.
            slots = permutations[offsets + swap_indices]
            permutations[offsets + swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            result.ravel(),
            set_ids * num_slots + slots,
            hashes & _LOW_32_BITS_MASK | rank << 32,
        )
        is_active = (result.max(axis=1) == _UNSET)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        if not len(elements):
            break
        if rank == 0:
            # Large sets have already terminated, so only elements of small sets need permutations.
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)),
                len(elements),
            )
            offsets = np.arange(len(elements)) * num_slots
            permutations[offsets + swap_indices[is_active]] = 0
        else:
            offsets = offsets[is_active]
    return result


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature's LSH bands to 64-bit keys, salted so that bands do not share keys."""
    keys = splitmix64(np.arange(num_bands))
    for values in np.moveaxis(signatures.reshape(len(signatures), num_bands, -1), 2, 0):
        keys = splitmix64(keys ^ values)
    return keys.view(np.int64)


def _hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams]
    for shift in range(1, ngram_size):
        ngram_hashes = (
            ngram_hashes * _ODD_MULTIPLIER + hashes[shift : shift + num_ngrams]
        )
    return splitmix64(ngram_hashes)
