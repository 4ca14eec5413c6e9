"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. A trigram's vector is the elementwise product
(binding) of its letter vectors, rotated by position. A text's profile is the sum (bundling) of its
trigram vectors, and a language's prototype is the sum of its text profiles. Texts are assigned to
the prototype with the highest cosine similarity (Joshi, Halseth and Kanerva, "Language Geometry
using Random Indexing"). Vectors are stored as bits until they are summed, so binding is an XOR.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    MIB,
    iter_block_slices,
    map_texts,
    find_run_starts,
    splitmix64,
    text_or_empty,
)

UNDETERMINED = "und"

_BLOCK_BYTES = MIB // 2
_TRIGRAMS_PER_PRODUCT = 512
_CODE_POINT_BITS = 21
_MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and a unit-length prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, text_column: str = "text") -> Column:
        """Return a struct of the nearest `lang` and its cosine similarity `score`, floored at 0.

        Returns `und` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties go to the language that sorts first. Texts are never truncated, and the
        result does not depend on other columns or rows.
        """
        return map_texts(
            text_column, self._nearest, "lang string, score double", _BLOCK_BYTES
        )

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        profiles = compute_text_profiles(texts, self.prototypes.shape[1])
        norms = np.linalg.norm(profiles, axis=1, keepdims=True)
        similarities = np.einsum("td,ld->tl", profiles, self.prototypes) / np.maximum(
            norms, 1
        )
        label_scores = np.hstack([np.where(norms == 0, np.inf, -np.inf), similarities])
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            label_scores.argmax(axis=1)
        )
        scores = similarities.max(axis=1, initial=0).clip(max=1)
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])


def fit_language_model(
    documents_df: DataFrame,
    *,
    dimensions: int = 2048,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit language prototypes on labelled texts. Each task emits one integer vector per language.

    Rows with a null label or no letters are ignored. Duplicate rows are counted each time.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("The dimensions must be a multiple of 64")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in batches:
            for rows in iter_block_slices(batch["text"], _BLOCK_BYTES):
                labels = batch["lang"][rows].dictionary_encode()
                profiles = compute_text_profiles(
                    batch["text"][rows], dimensions, labels.indices.to_numpy()
                )
                for language, profile in zip(
                    labels.dictionary.to_pylist(), profiles, strict=True
                ):
                    sums[language] += profile.astype(np.int64)
        for language, total in sums.items():
            yield pa.record_batch(
                {
                    "lang": [language] * dimensions,
                    "axis": np.arange(dimensions),
                    "value": total,
                }
            )

    totals = (
        documents_df.select(
            F.col(label_column).cast("string").alias("lang"),
            text_or_empty(text_column).alias("text"),
        )
        .filter(F.col("lang").isNotNull())
        .mapInArrow(compute_partial_sums, "lang string, axis long, value long")
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "value")))["value"])
        .orderBy("lang")
        .take(_MAX_LANGUAGES + 1)
    )
    if len(totals) > _MAX_LANGUAGES:
        raise ValueError(f"{label_column} holds more than {_MAX_LANGUAGES} languages")
    nonzero_totals = {language: total for language, total in totals if any(total)}
    prototypes = np.array(list(nonzero_totals.values()), float).reshape(
        len(nonzero_totals), dimensions
    )
    return LanguageModel(
        list(nonzero_totals), prototypes / np.linalg.norm(prototypes, axis=1)[:, None]
    )


def filter_identified_languages(
    documents_df: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.05,
    text_column: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows that match a known language with at least `min_score`.

    Unrelated vectors have a cosine similarity of about 1 / sqrt(dimensions); the default threshold
    is just above that.
    """
    prediction = model.predict(text_column)
    return documents_df.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def compute_text_profiles(
    texts: pa.Array, dimensions: int, groups: np.ndarray | None = None
) -> np.ndarray:
    """Compute each text's profile, or the sum per group if `groups` gives each text's group index.

    Trigrams are weighted by the rounded square root of their count in the text, so repeated lines
    do not dominate. All sums are integer-valued and therefore independent of summation order.
    """
    groups = np.arange(len(texts)) if groups is None else groups
    trigrams, trigram_indices, text_indices, counts = _count_trigrams(texts)
    weights = np.rint(np.sqrt(counts))
    group_indices = groups[text_indices]
    group_count = int(groups.max()) + 1
    negative_sums = np.zeros((group_count, dimensions))
    for start in range(0, len(trigrams), _TRIGRAMS_PER_PRODUCT):
        bits = encode_trigrams(
            trigrams[start : start + _TRIGRAMS_PER_PRODUCT], dimensions
        )
        chunk = slice(*np.searchsorted(trigram_indices, [start, start + len(bits)]))
        flat_indices = group_indices[chunk] * len(bits) + (
            trigram_indices[chunk] - start
        )
        group_weights = np.bincount(
            flat_indices, weights[chunk], group_count * len(bits)
        ).astype(np.float32)
        negative_sums += group_weights.reshape(group_count, -1) @ bits.astype(
            np.float32
        )
    return np.bincount(group_indices, weights, group_count)[:, None] - 2 * negative_sums


def encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams (three packed code points each) as bit vectors. A set bit represents -1."""
    n_words = dimensions // 64
    vectors = np.zeros((len(trigrams), n_words), np.uint64)
    for position in range(3):
        letters = (trigrams >> position * _CODE_POINT_BITS) & (2**_CODE_POINT_BITS - 1)
        vectors ^= splitmix64(
            letters[:, None] * n_words + np.roll(np.arange(n_words), position)
        )
    return np.unpackbits(vectors.view(np.uint8), axis=1)


def _count_trigrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the distinct trigrams and sorted (trigram index, text index, count) entries."""
    lowered = pc.utf8_lower(texts)
    padded_text = " ".join(["", *lowered.to_pylist(), ""])
    if len(texts) == 1:
        vocabulary, counts = _count_trigrams_chunked(padded_text)
        return vocabulary, np.arange(len(vocabulary)), np.zeros_like(vocabulary), counts
    packed, is_letter = _extract_letter_trigrams(padded_text)
    trigrams = pa.array(packed).dictionary_encode()
    text_indices = np.repeat(
        np.arange(len(texts)), pc.utf8_length(lowered).to_numpy() + 1
    )[:-1]
    keys = np.sort(
        trigrams.indices.to_numpy().astype(np.int64) << 32 | text_indices[is_letter]
    )
    run_starts = find_run_starts(keys)
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts]
    return trigrams.dictionary.to_numpy(), keys >> 32, keys & (2**32 - 1), counts


def _count_trigrams_chunked(padded_text: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the distinct trigrams of an arbitrarily long text, one chunk at a time."""
    vocabulary = np.array([], np.int64)
    counts = np.array([])
    for start in range(0, len(padded_text), _BLOCK_BYTES):
        packed, _ = _extract_letter_trigrams(
            padded_text[start : start + _BLOCK_BYTES + 2]
        )
        chunk_trigrams, chunk_counts = np.unique(packed, return_counts=True)
        vocabulary, inverse = np.unique(
            np.append(vocabulary, chunk_trigrams), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, chunk_counts))
    return vocabulary, counts


def _extract_letter_trigrams(padded_text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed trigram centred on each letter, and a mask of those letters' positions.

    The first and last characters are context only. All non-letters map to one word boundary marker.
    """
    codes = np.frombuffer(padded_text.encode("utf-32-le"), np.int32).astype(np.int64)
    letter_lookup = np.zeros(codes.max() + 1, np.int64)
    letters = [
        code
        for code in np.flatnonzero(np.bincount(codes)).tolist()
        if chr(code).isalpha()
    ]
    letter_lookup[letters] = letters
    codes = letter_lookup[codes]
    is_letter = codes[1:-1] != 0
    packed = (codes[:-2] << _CODE_POINT_BITS | codes[1:-1]) << _CODE_POINT_BITS | codes[
        2:
    ]
    return packed[is_letter], is_letter
