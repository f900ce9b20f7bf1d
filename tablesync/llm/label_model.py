"""Weak supervision from noisy votes, without ground truth (Ratner et al., "Data Programming", 2016).

Both models are fitted on one row per distinct vote or feature pattern, weighted by frequency.
Spark counts the patterns across all spans; the number of patterns is independent of corpus size.
"""

import numpy as np

# Prior for each labeler, expressed as an accuracy over a number of pseudo-votes.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 20
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7


def posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each span is positive given its votes (1, -1 or 0 to abstain)."""
    return _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    The only evidence is agreement and conflict between labelers; otherwise the prior applies.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    weights = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(_MAX_ITERATIONS):
        positive_probs = posteriors(votes, accuracies)[:, None]
        expected_correct = weights @ (
            (votes > 0) * positive_probs + (votes < 0) * (1 - positive_probs)
        )
        total_votes = weights @ (votes != 0)
        prev_accuracies = accuracies
        accuracies = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            total_votes + _PRIOR_VOTES
        )
        if np.allclose(prev_accuracies, accuracies, rtol=0, atol=_TOLERANCE):
            break
    return accuracies


def fit_classifier(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Fit logistic regression weights to soft ``targets`` using damped Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + l2_penalty * weights
        hessian = (features.T * counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
