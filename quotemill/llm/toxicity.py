"""A toxicity classifier trained with counterfactual logit pairing to reduce identity bias.

The model is a logistic regression on word and prefix counts. Each labelled sentence with an
identity term is paired with the same sentence about another group, and the squared difference of
their logits is added to the loss (Garg et al., "Counterfactual Fairness in Text Classification
through Robustness"). Weights are non-negative, so adding benign text cannot lower a score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    MIB,
    iter_block_slices,
    list_array,
    map_texts,
    lengths_to_offsets,
    find_run_starts,
    text_or_empty,
)
from quotemill.llm.identity_terms import IDENTITY_TERMS, TermSwapper
from quotemill.llm.ranges import hash_sample
from quotemill.llm.sparse_logistic import SparseRows, fit_paired_logistic, sigmoid
from quotemill.sources.scratch import materialize

THRESHOLD = 0.7

# Prefix features of these lengths help the model generalize to unseen inflections.
_PREFIX_LENGTHS = (4, 5, 6, 7)
_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_MIN_LIFT = 4
_BLOCK_BYTES = 2 * MIB


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with weights keyed by feature: a lower-case word or a prefix ending in `*`."""

    weights: dict[str, float]
    bias: float

    def score(self, text_column: str = "text") -> Column:
        """Score each full text independently from 0 to 1. Null and empty texts score lowest."""
        features = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()))

        def score_block(texts: pa.Array) -> pa.Array:
            rows, columns, values = _build_feature_matrix(texts, features)[0]
            weighted_sums = np.bincount(rows, weights[columns] * values, len(texts))
            return pa.array(sigmoid(self.bias + weighted_sums))

        return map_texts(text_column, score_block, "double", _BLOCK_BYTES)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_features: int = 20_000,
    sparsity: float = 1.0,
    ridge: float = 0.3,
    fairness: float = 10.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a model on `documents` (doc_id, text) and `labels` (doc_id, toxic as 0 or 1).

    At most `max_examples` labelled documents are sampled by id hash. Distributed feature selection
    keeps the top `max_features` predictors of toxicity, and only their per-example counts are
    collected to the driver. `sparsity` and `ridge` are the L1 and L2 penalties. `fairness` is the
    weight of a counterfactual pair relative to a clean example. Class weights are balanced.

    Null ids and labels are skipped, and null text is treated as empty. Rows are deduplicated by id
    and are toxic if any of their labels is. Other columns are ignored. If either class is missing,
    the model predicts a constant: the smoothed fraction of toxic examples, or 0.5 with no examples.
    """
    examples = _sample_examples(documents, labels, max_examples)
    class_counts = dict(examples.groupBy("toxic").count().collect())
    clean_count = class_counts.get(0, 0)
    toxic_count = class_counts.get(1, 0)
    if not (clean_count and toxic_count):
        return ToxicityModel({}, float(np.log((toxic_count + 1) / (clean_count + 1))))
    features = _select_features(examples, clean_count, toxic_count, max_features)
    matrix, targets = _build_training_data(
        examples, features, TermSwapper(identity_terms)
    )
    row_weights = np.select(
        [targets == 0, targets == 1], [1, clean_count / toxic_count], fairness
    )
    weights, bias = fit_paired_logistic(
        matrix, targets, row_weights, len(features), sparsity, ridge
    )
    nonzero_weights = {
        name: weight
        for name, weight in zip(features, weights.tolist(), strict=True)
        if weight
    }
    return ToxicityModel(nonzero_weights, bias)


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return documents.filter(model.score(text_column) < threshold)


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = (
        labels.filter(F.col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    # At most `limit` ids are broadcast, so the corpus is scanned but not shuffled.
    sampled = F.broadcast(hash_sample(materialize(valid_labels), limit, "doc_id"))
    texts = documents.select("doc_id", text_or_empty("text").alias("text")).join(
        sampled, "doc_id"
    )
    return materialize(
        texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )


def _select_features(
    examples: DataFrame, clean_count: int, toxic_count: int, limit: int
) -> list[str]:
    """Select the top features by chi-square, requiring two toxic examples and `_MIN_LIFT` lift."""

    def count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["text"], _BLOCK_BYTES):
                (rows, columns, _), vocabulary = _build_feature_matrix(
                    batch["text"][block]
                )
                is_toxic = batch["toxic"][block].to_numpy()[rows] == 1
                yield pa.record_batch(
                    {
                        "feature": vocabulary,
                        "toxic": np.bincount(
                            columns[is_toxic], minlength=len(vocabulary)
                        ),
                        "clean": np.bincount(
                            columns[~is_toxic], minlength=len(vocabulary)
                        ),
                    }
                )

    toxic_rate = F.col("toxic") / toxic_count
    clean_rate = F.col("clean") / clean_count
    chi_square = (toxic_rate - clean_rate) ** 2 / (F.col("toxic") + F.col("clean"))
    ranked_features = (
        examples.select("text", "toxic")
        .mapInArrow(count_examples, "feature string, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") >= 2) & (toxic_rate >= _MIN_LIFT * clean_rate))
        .orderBy(chi_square.desc(), "feature")
    )
    return [row.feature for row in ranked_features.take(limit)]


def _build_training_data(
    examples: DataFrame, features: list[str], swapper: TermSwapper
) -> tuple[SparseRows, np.ndarray]:
    """Build a labelled feature row per example and a NaN-labelled row per counterfactual pair."""
    vocabulary = pa.array(features, pa.string())

    def to_record_batch(
        matrix: SparseRows, seeds: pa.Array, labels: pa.Array
    ) -> pa.RecordBatch:
        offsets = lengths_to_offsets(np.bincount(matrix.rows, minlength=len(seeds)))
        columns = list_array(offsets, matrix.columns)
        values = list_array(offsets, matrix.values)
        return pa.record_batch(
            {"seed": seeds, "toxic": labels, "columns": columns, "values": values}
        )

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (
                batch[rows] for rows in iter_block_slices(batch["text"], _BLOCK_BYTES)
            ):
                matrix = _build_feature_matrix(block["text"], vocabulary)[0]
                yield to_record_batch(matrix, block["seed"], block["toxic"])
                mentions = block.filter(
                    pc.match_substring_regex(block["text"], swapper.pattern)
                )
                pairs = [
                    (example["seed"], *pair)
                    for example in mentions.to_pylist()
                    for pair in swapper.pairs(example["text"], example["seed"])
                ]
                if pairs:
                    seeds, *sentences = map(pa.array, zip(*pairs))
                    diffs = _subtract_sparse(
                        *(
                            _build_feature_matrix(texts, vocabulary)[0]
                            for texts in sentences
                        )
                    )
                    yield to_record_batch(
                        diffs, seeds, pa.nulls(len(seeds), pa.int32())
                    )

    table = (
        examples.select(F.xxhash64("doc_id").alias("seed"), "toxic", "text")
        .mapInArrow(
            vectorize, "seed long, toxic int, columns array<long>, values array<double>"
        )
        .filter(F.col("toxic").isNotNull() | (F.size("columns") > 0))
        .toArrow()
        .sort_by([("seed", "ascending"), ("toxic", "ascending")])
    )
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    coo_arrays = (pc.list_parent_indices(columns), columns.flatten(), values.flatten())
    labels = table["toxic"].cast(pa.float64()).to_numpy()
    return SparseRows(*(array.to_numpy() for array in coo_arrays)), labels


def _build_feature_matrix(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return a sparse log(1 + count) matrix and its vocabulary (default: all observed features)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    feature_token_ids, features = _extract_token_features(tokens.dictionary)
    vocabulary = features.unique() if vocabulary is None else vocabulary
    columns = pc.index_in(features, vocabulary).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(columns >= 0)
    matched_indices = matched_indices[np.argsort(feature_token_ids[matched_indices])]
    offsets = lengths_to_offsets(
        np.bincount(
            feature_token_ids[matched_indices], minlength=len(tokens.dictionary)
        )
    )

    token_ids = tokens.indices.to_numpy()
    positions = np.flatnonzero((np.diff(offsets) > 0)[token_ids])
    matches = list_array(offsets, columns[matched_indices]).take(token_ids[positions])
    rows = pc.list_parent_indices(token_lists).to_numpy()[positions][
        pc.list_parent_indices(matches).to_numpy()
    ]
    packed_indices = np.sort(rows << 32 | matches.flatten().to_numpy())
    run_starts = find_run_starts(packed_indices)
    return (
        _sparse_from_packed_indices(
            packed_indices[run_starts],
            np.log1p(np.diff(run_starts, append=len(packed_indices))),
        ),
        vocabulary,
    )


def _extract_token_features(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract word and prefix features as parallel arrays of token indices and features."""
    word_lists = pc.split_pattern_regex(pc.utf8_lower(tokens), _NON_WORD_PATTERN)
    words = word_lists.flatten()
    parent_indices = pc.list_parent_indices(word_lists).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    token_ids = [parent_indices[lengths > 0]]
    features = [words.filter(lengths > 0)]
    for length in _PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words.filter(lengths >= length), 0, length)
        token_ids.append(parent_indices[lengths >= length])
        features.append(pc.binary_join_element_wise(prefixes, "*", ""))
    return np.concatenate(token_ids), pa.concat_arrays(features)


def _subtract_sparse(left: SparseRows, right: SparseRows) -> SparseRows:
    packed_indices = np.concatenate(
        [matrix.rows << 32 | matrix.columns for matrix in (left, right)]
    )
    unique_indices, inverse = np.unique(packed_indices, return_inverse=True)
    values = np.bincount(inverse, np.concatenate([left.values, -right.values])).astype(
        float
    )
    return _sparse_from_packed_indices(unique_indices[values != 0], values[values != 0])


def _sparse_from_packed_indices(
    packed_indices: np.ndarray, values: np.ndarray
) -> SparseRows:
    return SparseRows(packed_indices >> 32, packed_indices & (2**32 - 1), values)
