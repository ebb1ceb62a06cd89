"""Train a span classifier from labelling function votes, without any labelled data.

Training uses only the counts of distinct feature patterns, of which there are at most a few hundred
per PII type regardless of corpus size. The label model follows Ratner et al., "Data Programming"
(2016): each labelling function has its own accuracy when it does not abstain.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Prior accuracy of each labelling function, and the strength of that prior as a pseudo-count of votes.
LABELLERS = {
    "shape": 0.8,
    "check": 0.95,
    "gazetteer": 0.8,
    "cue": 0.85,
    "counter_cue": 0.95,
    "boundary": 0.9,
}
PRIOR_VOTES = 20

# Labelling functions are assumed to be better than random, which rules out the label-swapped solution.
# The base rate is bounded so that it cannot outweigh an unopposed vote.
_RELIABILITY_RANGE = (0.7, 0.999)
_BASE_RATE_RANGE = (0.35, 0.65)
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labelling function accuracies and feature weights for one PII type."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]


def fit(patterns: np.ndarray, counts: Sequence[int]) -> SpanClassifier:
    """Fit a classifier to feature rows weighted by ``counts``. Each row starts with the votes (-1, 0 or 1)."""
    sample_weights = np.asarray(counts, float)
    accuracies, posteriors = aggregate_votes(
        patterns[:, : len(LABELLERS)], sample_weights
    )
    prior_weights = np.pad(
        _log_odds(accuracies), (0, patterns.shape[1] - len(LABELLERS))
    )
    weights = _logistic_regression(patterns, posteriors, sample_weights, prior_weights)
    return SpanClassifier(
        dict(zip(LABELLERS, accuracies.tolist())), tuple(weights.tolist())
    )


def aggregate_votes(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labelling function accuracies and each pattern's PII probability by expectation-maximisation."""
    priors = np.array(list(LABELLERS.values()))
    accuracies, base_rate = priors, 0.5
    for _ in range(_MAX_ITERATIONS):
        posteriors = _sigmoid(votes @ _log_odds(accuracies) + _log_odds(base_rate))
        expected_positives = counts * posteriors
        expected_correct = expected_positives @ (votes > 0) + (
            counts - expected_positives
        ) @ (votes < 0)
        estimates = (expected_correct + PRIOR_VOTES * priors) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        prev_accuracies = accuracies
        accuracies = estimates.clip(*_RELIABILITY_RANGE)
        base_rate = np.clip(
            (expected_positives.sum() + PRIOR_VOTES / 2) / (counts.sum() + PRIOR_VOTES),
            *_BASE_RATE_RANGE
        )
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            break
    return accuracies, posteriors


def _logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit soft targets with Newton's method, using a unit L2 penalty centred on ``prior_weights``."""
    weights = prior_weights
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (predicted - targets)) + weights - prior_weights
        )
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
