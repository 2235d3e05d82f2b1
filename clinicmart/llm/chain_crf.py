"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) that labels lines good or bad.

Up to a constant, the log-probability of a label sequence is the sum of the unary scores of its good lines plus the
``coupling`` of each adjacent pair with the same label. A line's unary score is linear in its own features and those
of the previous and next lines. Documents are concatenated into one chain, with zero coupling across boundaries.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_STEPS_AT_ONCE = 2**16

# Assume a small fraction of labels is wrong, so that no single document can dominate the fit.
_LABEL_NOISE = 1e-3
# Document-level labels cannot separate a line's own features from its neighbours', so penalise the latter more.
_PENALTY_FACTORS = np.array([1.0, 20.0, 20.0])
_MIN_STD = 0.05
_FINITE_DIFF_STEP = 1e-3


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters. ``weights`` has one row per feature and columns for the current, previous and next line."""

    weights: np.ndarray
    coupling: float

    def good_lines(
        self, feature_scores: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Return the probability that each line is good, given ``features @ weights`` and its document index."""
        same_doc = _same_text_as_previous(doc_indices)
        return compute_marginals(
            _unary_scores(feature_scores, same_doc), self.coupling * same_doc
        )[0]


def compute_marginals(
    unary: np.ndarray, coupling: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get each line's probability of being good and of matching the previous label.

    ``coupling`` is the pairwise score between each line and the previous one, and is 0 for the first line.
    """
    p_same = _sigmoid(np.clip(coupling, -20, 20))
    prev_forward = np.append(0.5, _forward(unary, p_same))[:-1]
    backward = _forward(unary[::-1], np.append(p_same, 0.5)[:0:-1])[::-1]
    prior = _agreement_probability(prev_forward, p_same)
    normaliser = _agreement_probability(prior, backward)
    return (
        prior * backward / normaliser,
        p_same * _agreement_probability(prev_forward, backward) / normaliser,
    )


def compute_length_weights(lengths: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return each line's length as a fraction of the total line length of its document."""
    return lengths / np.bincount(doc_indices, lengths)[doc_indices]


def fit_chain(
    features: np.ndarray,
    lengths: np.ndarray,
    doc_indices: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float,
) -> ChainCrf:
    """Fit the CRF to the document-level labels in ``targets``. The first feature must be the constant 1.

    Line labels are latent: training minimises the cross-entropy between each document's label and the
    length-weighted mean of its line marginals.
    """
    scaler = np.diag(1 / np.maximum(features.std(axis=0), _MIN_STD))
    scaler[0] = -features.mean(axis=0) @ scaler
    scaler[0, 0] = 1
    features, line_weights = features @ scaler, compute_length_weights(
        lengths, doc_indices
    )
    penalties = l2_penalty * np.append(
        np.tile(_PENALTY_FACTORS, features.shape[1]), 1.0
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_and_gradient(
            params, features, line_weights, doc_indices, targets
        )
        return loss + penalties @ params**2 / 2, gradient + penalties * params

    best_params = _minimise(objective, np.zeros(len(penalties)))
    return ChainCrf(scaler @ best_params[:-1].reshape(-1, 3), float(best_params[-1]))


def loss_and_gradient(
    params: np.ndarray,
    features: np.ndarray,
    line_weights: np.ndarray,
    doc_indices: np.ndarray,
    targets: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the mean document cross-entropy and its gradient, ordered as the flattened weights, then the coupling.

    The Jacobian of the marginals is symmetric, so two inference passes with perturbed unary scores give the full
    gradient by finite differences (Domke, 2010).
    """
    same_doc = _same_text_as_previous(doc_indices)
    unary = _unary_scores(features @ params[:-1].reshape(-1, 3), same_doc)
    coupling = params[-1] * same_doc
    plus, minus = (
        np.array(
            compute_marginals(unary + sign * _FINITE_DIFF_STEP * line_weights, coupling)
        )
        for sign in (1, -1)
    )
    scores = np.bincount(
        doc_indices, line_weights * (plus[0] + minus[0]) / 2, len(targets)
    )
    p_good = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * scores
    loss = -np.mean(targets * np.log(p_good) + (1 - targets) * np.log1p(-p_good))

    grad_scores = (
        (1 - 2 * _LABEL_NOISE)
        * (p_good - targets)
        / (p_good * (1 - p_good) * len(targets))
    )
    grad_unary, grad_coupling = (
        grad_scores[doc_indices] * (plus - minus) / (2 * _FINITE_DIFF_STEP)
    )
    grad_by_position = np.array(
        [
            grad_unary,
            np.roll(grad_unary * same_doc, -1),
            np.roll(grad_unary, 1) * same_doc,
        ]
    )
    return loss, np.append((grad_by_position @ features).T, grad_coupling @ same_doc)


def _same_text_as_previous(doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of lines that belong to the same document as the previous line."""
    return np.diff(doc_indices, prepend=-1) == 0


def _unary_scores(feature_scores: np.ndarray, same_doc: np.ndarray) -> np.ndarray:
    as_current, as_previous, as_next = feature_scores.T
    return (
        as_current
        + np.roll(as_previous, 1) * same_doc
        + np.roll(as_next * same_doc, -1)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _agreement_probability(prob: np.ndarray, other: np.ndarray) -> np.ndarray:
    return prob * other + (1 - prob) * (1 - other)


def _forward(unary: np.ndarray, p_same: np.ndarray) -> np.ndarray:
    """Return the probability that each line is good, given the lines up to and including it."""
    beliefs = np.empty(len(unary))
    state = np.array([0.5, 0.5])
    for start in range(0, len(unary), _STEPS_AT_ONCE):
        block = slice(start, start + _STEPS_AT_ONCE)
        good, same = _sigmoid(unary[block]), p_same[block]
        products = _prefix_products(
            np.array([[same, 1 - same], [1 - same, same]]) * np.array([1 - good, good])
        )
        forward = state[0] * products[0] + state[1] * products[1]
        forward /= forward.sum(axis=0)
        beliefs[block], state = forward[1], forward[:, -1]
    return beliefs


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute the prefix products of 2 x 2 matrices along the last axis, up to a scale factor.

    Multiplying adjacent pairs halves the problem at each level, so the scan takes O(log n) array operations.
    """
    if matrices.shape[-1] < 2:
        return matrices
    products = np.empty_like(matrices)
    products[..., 0] = matrices[..., 0]
    products[..., 1::2] = _prefix_products(
        _normalised_matmul(matrices[..., :-1:2], matrices[..., 1::2])
    )
    products[..., 2::2] = _normalised_matmul(products[..., 1:-1:2], matrices[..., 2::2])
    return products


def _normalised_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[0] + left[:, 1:] * right[1]
    return product / product.sum(axis=(0, 1))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Find a local minimum using L-BFGS with backtracking line search. ``objective`` returns (value, gradient)."""
    (value, gradient), history = objective(params), deque(maxlen=10)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step = step / 2
            if np.abs(step).max() < 1e-9:
                return params
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial
        if np.abs(gradient).max() < 1e-5:
            break
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
