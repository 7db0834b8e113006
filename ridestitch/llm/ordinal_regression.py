"""Cumulative-link regression (McCullagh, 1980) on sparse binary features.

P(label > j) = sigmoid(score - threshold j), with one set of weights shared by all thresholds.
"""

import numpy as np

_STEPS = 600
_STEP_SIZE = 0.3


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(label > j) for each score and each threshold j."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_cumulative_logit(
    rows: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds by maximum likelihood, using projected Adam.

    Example `rows[i]` has feature `features[i]`, and `labels` are zero-based. Weights are
    non-negative and L1-regularized with strength `penalty`, which leaves most of them at 0.
    """
    n_thresholds = labels.max(initial=0)
    parameters = np.concatenate([np.zeros(n_features), np.ones(n_thresholds)])
    # The first threshold is unconstrained. The rest are stored as positive gaps to stay ordered.
    lower_bounds = np.concatenate(
        [np.zeros(n_features), np.where(np.arange(n_thresholds), 1e-3, -np.inf)]
    )
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        weights, gaps = np.split(parameters, [n_features])
        scores = np.bincount(rows, weights[features], len(labels))
        score_grad, threshold_grad = _gradients(scores, np.cumsum(gaps), labels)
        weight_grad = np.bincount(features, score_grad[rows], n_features) + penalty
        gradient = np.concatenate([weight_grad, np.cumsum(threshold_grad[::-1])[::-1]])
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.95 * moment2 + 0.05 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
        )
        parameters = np.maximum(
            parameters - _STEP_SIZE * (1 - step / _STEPS) * direction, lower_bounds
        )
    weights, gaps = np.split(parameters, [n_features])
    return weights, np.cumsum(gaps)


def _gradients(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    p_above = _sigmoid(scores - edges[labels + 1])
    p_below = _sigmoid(edges[labels] - scores)
    exp_neg_gap = np.exp(-np.diff(edges))
    gap_term = (exp_neg_gap / (1 - exp_neg_gap))[labels]
    edge_grad = np.bincount(labels, p_below + gap_term, len(edges))
    edge_grad = edge_grad - np.bincount(labels + 1, p_above + gap_term, len(edges))
    return p_above - p_below, edge_grad[1:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
