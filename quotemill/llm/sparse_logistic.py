"""Sparse logistic regression with a penalty on score differences within counterfactual pairs."""

from typing import NamedTuple

import numpy as np

_MAX_ACTIVE_SET_ROUNDS = 40
_FEATURES_PER_ROUND = 64
_SWEEPS = 8
_TOLERANCE = 1e-2


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_paired_logistic(
    matrix: SparseRows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    num_features: int,
    sparsity: float,
    ridge: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by coordinate descent with Newton steps.

    Rows labelled 0 or 1 use logistic loss. A row labelled NaN is the difference between a sentence
    and its counterfactual, and its loss is half its squared score.

    `sparsity` is the L1 penalty: only features whose gradient outweighs it enter the active set,
    steepest first. The L2 penalty, `ridge` times half the squared weight, spreads weight across
    correlated features.
    """
    order = np.argsort(matrix.columns, kind="stable")
    rows, columns, values = (entries[order] for entries in matrix)
    column_offsets = np.searchsorted(columns, np.arange(num_features + 1))
    is_pair = np.isnan(labels)
    labelled_rows = np.flatnonzero(~is_pair)
    weights = np.zeros(num_features)
    bias = 0.0
    scores = np.zeros(len(labels))

    def compute_derivatives(
        row_idx: np.ndarray | slice,
    ) -> tuple[np.ndarray, np.ndarray]:
        probs = sigmoid(scores[row_idx])
        grad = np.where(is_pair[row_idx], scores[row_idx], probs - labels[row_idx])
        hess = np.where(is_pair[row_idx], 1, probs * (1 - probs))
        return sample_weights[row_idx] * grad, sample_weights[row_idx] * hess

    def take_step(
        row_idx: np.ndarray, x: np.ndarray, reg_grad: float, min_step: float
    ) -> float:
        grad, hess = compute_derivatives(row_idx)
        newton_step = -(grad @ x + reg_grad) / (hess @ x**2 + ridge + 1e-9)
        step = min(max(newton_step, min_step, -1), 1)
        scores[row_idx] += step * x
        return step

    active_set = np.array([], int)
    for _ in range(_MAX_ACTIVE_SET_ROUNDS):
        previous = np.append(weights, bias)
        for _ in range(_SWEEPS):
            bias += take_step(labelled_rows, np.ones(len(labelled_rows)), 0, -1)
            for column in active_set:
                span = slice(column_offsets[column], column_offsets[column + 1])
                reg_grad = sparsity + ridge * weights[column]
                weights[column] += take_step(
                    rows[span], values[span], reg_grad, -weights[column]
                )
        row_grads, _ = compute_derivatives(slice(None))
        gradient = sparsity + np.bincount(
            columns, row_grads[rows] * values, num_features
        )
        candidates = np.flatnonzero((weights == 0) & (gradient < -_TOLERANCE))
        if (
            not len(candidates)
            and np.abs(np.append(weights, bias) - previous).max() < _TOLERANCE
        ):
            break
        selected = candidates[
            np.argsort(gradient[candidates], kind="stable")[:_FEATURES_PER_ROUND]
        ]
        active_set = np.concatenate([np.flatnonzero(weights), selected])
    return weights, bias
