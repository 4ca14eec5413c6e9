"""A tree-structured conditional random field that labels DOM nodes as content or boilerplate.

A node's features determine three log-potentials: content, content under a boilerplate parent, and
boilerplate under a content parent. Sum-product message passing computes the exact marginals in an
upward and a downward pass. All pages in a forest are processed together, level by level.
"""

from collections.abc import Sequence

import numpy as np

from quotemill.llm.batches import lengths_to_offsets
from quotemill.llm.dom import (
    ARTICLE,
    CLUTTER,
    HEADER,
    NODE_KIND_IDS,
    NODE_KINDS,
    MAIN,
    Forest,
)
from quotemill.llm.sparse_logistic import sigmoid

# Bit flag for the element whose paragraphs contain the most prose on its page.
_DENSEST = 16
_CONTEXTS = 32
_LENGTH_BIN_EDGES = [4, 12, 30, 60, 120, 250, 500]
_RATIO_BIN_EDGES = [0.01, 0.05, 0.15, 0.3, 0.5, 0.7, 0.9]

_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 0.1


def get_trusted_landmarks(forest: Forest) -> np.ndarray:
    """Return landmark flags, clearing CLUTTER on nodes that wrap the headline and most prose."""
    prose_chars = forest.subtree_sums(forest.chars - forest.link_chars)
    has_headline = (
        forest.subtree_sums(
            np.isin(forest.kind, [NODE_KIND_IDS["h1"], NODE_KIND_IDS["main"]])
        )
        > 0
    )
    wraps_page = has_headline & (2 * prose_chars > forest.page_max(prose_chars))
    return np.where(wraps_page, forest.landmarks & ~CLUTTER, forest.landmarks)


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return the feature indices of each node. All features are language-independent."""
    is_text, node_flags = forest.kind == NODE_KIND_IDS["#text"], get_trusted_landmarks(
        forest
    )
    is_candidate = forest.inherited(node_flags) & (CLUTTER | HEADER) == 0
    prose_chars = (forest.chars - forest.link_chars) * is_candidate
    container = forest.parent[forest.leaves]
    block_count = forest.subtree_sums(is_text)
    is_paragraph = (forest.kind == NODE_KIND_IDS["p"]) | (block_count == 1)
    container = np.where(is_paragraph[container], forest.parent[container], container)
    container_chars = np.bincount(
        container, prose_chars[forest.leaves], len(prose_chars)
    )
    node_flags = node_flags | _DENSEST * (
        (container_chars > 0) & (container_chars == forest.page_max(container_chars))
    )
    context = forest.inherited(node_flags)
    page_flags = sum(
        forest.page_max(node_flags * is_candidate & bit) for bit in (ARTICLE, MAIN)
    )

    chars = forest.subtree_sums(forest.chars)
    prose_chars = forest.subtree_sums(prose_chars)
    length_bin = np.digitize(chars / block_count.clip(min=1), _LENGTH_BIN_EDGES)
    link_density_bin = np.digitize(
        forest.subtree_sums(forest.link_chars) / chars.clip(min=1), _RATIO_BIN_EDGES
    )
    prose_ratio_bin = np.digitize(
        prose_chars / forest.page_max(prose_chars).clip(min=1), _RATIO_BIN_EDGES
    )
    has_headline = forest.subtree_sums(forest.kind == NODE_KIND_IDS["h1"]) > 0
    # Proximity counts how many of the node, its parent and grandparent contain the densest element.
    has_densest = forest.subtree_sums(node_flags & _DENSEST).clip(max=1)
    proximity = (
        has_densest
        + has_densest[forest.parent]
        + has_densest[forest.parent[forest.parent]]
    )
    in_main_article = (
        forest.inherited(node_flags * has_densest) & (ARTICLE | _DENSEST) != 0
    )
    kind = np.where(is_text, forest.kind[forest.parent], forest.kind)
    in_content_landmark = context & (ARTICLE | MAIN) != 0

    num_kinds = len(NODE_KINDS)
    num_length_bins = len(_LENGTH_BIN_EDGES) + 1
    num_ratio_bins = len(_RATIO_BIN_EDGES) + 1
    templates = [
        [],
        [(kind, num_kinds)],
        [(kind, num_kinds), (context & HEADER != 0, 2), (in_content_landmark, 2)],
        [(node_flags, _CONTEXTS)],
        [(context & CLUTTER != 0, 2)],
        [(context & ~_DENSEST, _CONTEXTS), (page_flags, 4)],
        [(context, _CONTEXTS), (page_flags, 4)],
        [(length_bin, num_length_bins), (in_content_landmark, 2)],
        [(link_density_bin, num_ratio_bins), (in_content_landmark, 2)],
        [
            (prose_ratio_bin, num_ratio_bins),
            (has_headline, 2),
            (in_content_landmark, 2),
        ],
        [(in_main_article, 2), (in_content_landmark, 2), (context & CLUTTER != 0, 2)],
        [(proximity, 4), (in_main_article, 2), (kind, num_kinds)],
    ]
    columns, sizes = [], []
    for template in templates:
        values, shape = zip((is_text, 2), *template)
        columns.append(np.ravel_multi_index(values, shape))
        sizes.append(np.prod(shape))
    return np.column_stack(columns) + lengths_to_offsets(sizes)[:-1]


def compute_log_potentials(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the three log-potentials of each node. Features unseen in training get zero weight."""
    weights = np.pad(weights, [(0, max(features.max() + 1 - len(weights), 0)), (0, 0)])
    return sum(weights[column] for column in features.T)


def compute_marginals(
    potentials: np.ndarray, parent: np.ndarray, levels: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each node's marginal probabilities for the three events scored by its potentials."""
    content, entering, leaving = np.array(potentials.T)
    # Upward pass: each node sends its subtree's log-odds that the parent is content.
    for level in reversed(levels):
        content_message = np.logaddexp(leaving[level], content[level])
        boilerplate_message = np.logaddexp(0, content[level] + entering[level])
        np.add.at(content, parent[level], content_message - boilerplate_message)
    enter_prob = sigmoid(content + entering)
    stay_prob = sigmoid(content - leaving)
    # Downward pass: marginalize over the parent's label. Node 0 is never content.
    belief = np.zeros(len(parent))
    for level in levels:
        parent_belief = belief[parent[level]]
        belief[level] = (
            parent_belief * stay_prob[level] + (1 - parent_belief) * enter_prob[level]
        )
    joint_prob = belief[parent] * stay_prob
    return np.column_stack([belief, belief - joint_prob, belief[parent] - joint_prob])


def fit_weights(
    features: np.ndarray,
    parent: np.ndarray,
    levels: Sequence[np.ndarray],
    is_content: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Maximize the log-likelihood with Adam. Its gradient is observed minus expected counts."""
    is_parent_content = is_content[parent]
    observed = np.column_stack(
        [is_content, is_content & ~is_parent_content, ~is_content & is_parent_content]
    )
    patterns, pattern_ids = np.unique(features, axis=0, return_inverse=True)
    weights = np.zeros((features.max() + 1, 3))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, iterations + 1):
        expected = compute_marginals(
            compute_log_potentials(patterns, weights)[pattern_ids], parent, levels
        )
        errors = (observed - expected).T
        pattern_errors = np.column_stack(
            [np.bincount(pattern_ids, error) for error in errors]
        )
        gradient = -_WEIGHT_DECAY * weights
        np.add.at(gradient, patterns, pattern_errors[:, None])
        first_moment += (gradient - first_moment) * 0.2
        second_moment += (gradient**2 - second_moment) * 0.05
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        weights += _LEARNING_RATE * (1 - step / (iterations + 1)) * direction
    return weights
