"""Train a weakly supervised classifier from labeler votes alone (Dawid and Skene, 1979; Ratner et al., 2016).

Both reliability estimation and training need only the count of each feature combination, which is
a table of a few hundred rows regardless of corpus size.
"""

from __future__ import annotations

import numpy as np

# The prior's weight is this pseudo-count plus this fraction of the votes. It resolves what the votes leave ambiguous.
_PRIOR_COUNT = 20
_PRIOR_FRACTION = 0.02
_RIDGE_FRACTION = 1e-4
_MAX_STEPS = 500
_TOLERANCE = 1e-9


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def compute_posteriors(
    votes: np.ndarray, reliability: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the probability of a true span for each row of votes (1, -1 or 0), assuming independent labeler errors."""
    return _sigmoid(_logit(base_rate) + votes @ _logit(reliability))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, by expectation-maximisation starting from `priors`.

    Only candidates with multiple votes are used, as a single vote cannot be confirmed or contradicted.
    The class prior is uniform, so a labeler gains reliability only by agreeing with others, not by
    always voting for one class. Estimates are floored at chance level (0.5).
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    vote_counts = counts @ np.abs(votes)
    prior_weight = _PRIOR_COUNT + _PRIOR_FRACTION * vote_counts
    reliability = priors
    for _ in range(_MAX_STEPS):
        posteriors = compute_posteriors(votes, reliability, 0.5)
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        previous = reliability
        reliability = np.maximum(
            (expected_correct + prior_weight * priors) / (vote_counts + prior_weight),
            0.5,
        )
        if np.abs(reliability - previous).max() < _TOLERANCE:
            break
    return reliability


def train_classifier(
    features: np.ndarray, counts: np.ndarray, reliability: np.ndarray, base_rate: float
) -> np.ndarray:
    """Fit a logistic regression to soft labels from the votes. Return the intercept, then one weight per feature.

    The votes are the leading feature columns. Weights unconstrained by the data keep the values the votes imply.
    """
    soft_labels = compute_posteriors(
        features[:, : len(reliability)], reliability, base_rate
    )
    design_matrix = np.column_stack([np.ones(len(features)), features])
    prior_mean = np.concatenate(
        [
            [_logit(base_rate)],
            _logit(reliability),
            np.zeros(features.shape[1] - len(reliability)),
        ]
    )
    # Exclude candidates with no votes, as they have no label. The classifier scores them on their shape features.
    counts = counts * features[:, : len(reliability)].any(axis=1)
    ridge = 1 + _RIDGE_FRACTION * counts.sum()
    weights = np.zeros(len(prior_mean))
    # The second derivative of the logistic loss is at most 1/4. Using that bound ensures every step lowers the loss.
    hessian_bound = design_matrix.T * counts @ design_matrix / 4 + ridge * np.eye(
        len(weights)
    )
    for _ in range(_MAX_STEPS):
        gradient = design_matrix.T @ (
            counts * (_sigmoid(design_matrix @ weights) - soft_labels)
        ) + ridge * (weights - prior_mean)
        step = np.linalg.solve(hessian_bound, gradient)
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
