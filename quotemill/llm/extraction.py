"""Main text extraction from web pages, using a tree-structured model to classify text blocks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import MIB, map_texts, lengths_to_offsets, text_or_empty
from quotemill.llm.content_model import (
    fit_weights,
    compute_marginals,
    extract_node_features,
    compute_log_potentials,
)
from quotemill.llm.dom import Forest, group_nodes_by_depth
from quotemill.llm.ranges import hash_sample

MAX_TRAINING_CHARS = 200_000

_BLOCK_BYTES = 2 * MIB
_TREE_SCHEMA = (
    "draw long, parent array<long>, depth array<long>, is_content array<boolean>, "
    "features array<long>"
)


@dataclass(frozen=True)
class ContentModel:
    """Fitted weights for the random field defined in `content_model`."""

    weights: np.ndarray

    def main_text(self, html_column: str = "html") -> Column:
        """Return the blocks with content probability above 0.5, one per line in page order.

        Character references are decoded and whitespace within a block is collapsed. Null HTML and
        pages without content produce an empty string. Each page is parsed independently and in
        full, regardless of length, nesting depth or malformed markup.
        """
        return map_texts(html_column, self._extract, "string", _BLOCK_BYTES)

    def _extract(self, pages: pa.Array) -> pa.Array:
        forest = Forest(pages.to_pylist())
        potentials = compute_log_potentials(extract_node_features(forest), self.weights)
        is_content = (
            compute_marginals(potentials, forest.parent, forest.levels)[:, 0] > 0.5
        )
        return pa.array(map("\n".join, forest.blocks_by_page(is_content)), pa.string())


def fit_content_model(
    labelled_df: DataFrame,
    *,
    max_pages: int = 2000,
    max_chars: int = MAX_TRAINING_CHARS,
    iterations: int = 200,
) -> ContentModel:
    """Fit a content model on pages with `html` and `main_text` (one block per line) columns.

    Takes a hash sample of up to `max_pages` pages no longer than `max_chars` characters. Pages are
    parsed on the executors, and only their tree features are collected to the driver. Rows with a
    null in either column are ignored. A model fitted on no pages extracts no text.
    """
    valid_df = labelled_df.filter(
        (F.length("html") <= max_chars) & F.col("main_text").isNotNull()
    )
    pages_df = valid_df.select(
        *[text_or_empty(name).alias(name) for name in ("html", "main_text")]
    )
    sample_df = hash_sample(pages_df, max_pages, "html", "main_text")
    sample_df = sample_df.withColumn("draw", F.xxhash64("html", "main_text"))
    trees = (
        sample_df.repartition(labelled_df.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(_build_labelled_trees, _TREE_SCHEMA)
        .toArrow()
        .sort_by("draw")
    )
    if not len(trees):
        return ContentModel(np.zeros((0, 3)))
    parent, depth, is_content, features = (
        trees[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in ("parent", "depth", "is_content", "features")
    )
    # Parent indices are relative to each tree's root, so offset them into the combined array.
    root_offsets = np.flatnonzero(depth == 0)
    parent = parent + root_offsets[lengths_to_offsets(depth == 0)[1:] - 1]
    features = features.reshape(len(parent), -1)
    return ContentModel(
        fit_weights(
            features, parent, group_nodes_by_depth(depth), is_content, iterations
        )
    )


def _build_labelled_trees(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = []
        for page in batch.to_pylist():
            forest = Forest([page["html"]])
            trees.append(
                {
                    "draw": page["draw"],
                    "parent": forest.parent.copy(),
                    "depth": forest.depth.copy(),
                    "is_content": _label_content_nodes(forest, page["main_text"]),
                    "features": extract_node_features(forest).ravel(),
                }
            )
        yield pa.RecordBatch.from_pylist(trees)


def _label_content_nodes(page: Forest, main_text: str) -> np.ndarray:
    """Mark the blocks of `main_text` and their ancestors up to the element containing them all."""
    lines = [
        " ".join(line.split())
        for line in reversed(main_text.split("\n"))
        if line.strip()
    ]
    is_block, is_content = np.zeros((2, len(page.parent)), bool)
    is_block[page.leaves] = True
    for node, text in zip(page.leaves, page.texts, strict=True):
        if lines and lines[-1] == text:
            is_content[node] = True
            lines.pop()
    n_content = page.subtree_sums(is_content)
    n_blocks = page.subtree_sums(is_block)
    ancestor_depth = page.depth[n_content == n_content[0]].max()
    return (
        (n_content > 0)
        & (page.depth > 0)
        & ((page.depth >= ancestor_depth) | (n_content == n_blocks))
    )
