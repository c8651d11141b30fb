"""Logistic regression on a bounded sample, with a penalty on the logit difference between paired rows."""

from typing import NamedTuple

import numpy as np

_NUM_STEPS = 600
# L1 and L2 regularization strengths, relative to the loss of a single example.
_L1_PENALTY = 0.3
_L2_PENALTY = 0.03


class CooMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_paired_logistic(
    features: CooMatrix,
    labels: np.ndarray,
    original_indices: np.ndarray,
    pair_penalty: float,
    signs: np.ndarray,
) -> list[float]:
    """Fit weights for the non-negative ``features`` using accelerated proximal gradient descent.

    Rows that point to themselves in ``original_indices`` contribute their log loss. Every other row contributes
    ``pair_penalty`` times the squared difference between its logit and its original's. Each weight is constrained
    to the sign given in ``signs``; a sign of 0 leaves it unconstrained and unregularized.
    """
    is_original = original_indices == np.arange(len(original_indices))
    l1 = _L1_PENALTY * signs
    l2 = _L2_PENALTY * np.abs(signs)

    def compute_loss_and_logit_grads(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights)
        diffs = logits - logits[original_indices]
        loss = (
            np.logaddexp(0, logits) - labels * logits
        ) @ is_original + pair_penalty * diffs @ diffs
        pair_grads = (
            2
            * pair_penalty
            * (diffs - np.bincount(original_indices, diffs, len(diffs)))
        )
        return (
            loss + l1 @ weights + l2 @ weights**2 / 2,
            (sigmoid(logits) - labels) * is_original + pair_grads,
        )

    # Precondition by each column's squared norm so that rare terms converge as fast as common ones.
    scales = 1 / (np.bincount(features.columns, features.values**2, len(signs)) + 1)
    weights = lookahead = np.zeros(len(signs))
    lr, momentum_steps = 1.0, 0
    for _ in range(_NUM_STEPS):
        loss, logit_grads = compute_loss_and_logit_grads(lookahead)
        gradient = features.transposed_times(logit_grads) + l1 + l2 * lookahead
        while True:
            updated = lookahead - lr * scales * gradient
            updated[updated * signs < 0] = 0
            step = updated - lookahead
            if (
                compute_loss_and_logit_grads(updated)[0]
                <= loss + gradient @ step + step @ (step / scales) / (2 * lr) + 1e-9
            ):
                break
            lr /= 2
        momentum_steps = (
            0 if (step / scales) @ (updated - weights) < 0 else momentum_steps + 1
        )
        weights, lookahead, lr = (
            updated,
            updated + momentum_steps / (momentum_steps + 3) * (updated - weights),
            lr * 1.1,
        )
    return weights.tolist()
