"""Cumulative-link ordinal regression on sparse binary features.

Based on McCullagh, "Regression Models for Ordinal Data" (1980). A text's score is the sum of its
feature weights, and P(grade > j) = sigmoid(score - thresholds[j]). All thresholds share the same
weights.
"""

import numpy as np

from marketlens.llm.arrays import Ragged

_TRAINING_STEPS = 400
_WEIGHT_STEP, _THRESHOLD_STEP = 1.0, 0.5


def fit(
    examples: Ragged, grades: np.ndarray, num_features: int, l1_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and ascending thresholds to rows of feature indices and their grades.

    Every grade from 0 to the maximum must be present. Proximal AdaGrad minimises the negative log
    likelihood plus ``l1_penalty`` times the sum of the weights. Weights are constrained to be
    non-negative, so padding a text cannot lower its grade. The thresholds are parameterised as the
    first threshold and the logs of the gaps between them, which keeps them ordered.
    """
    cumulative_probs = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    logits = np.log(cumulative_probs / (1 - cumulative_probs))
    threshold_params = np.append(logits[0], np.log(np.diff(logits)))
    weights = np.zeros(num_features)
    rows = examples.rows()
    weight_accumulator = np.ones(num_features)
    param_accumulator = np.ones(len(threshold_params))
    for _ in range(_TRAINING_STEPS):
        scores = examples.sums(weights[examples.values])
        score_grad, threshold_grad = compute_gradients(
            scores, grades, _params_to_thresholds(threshold_params)
        )

        grad = np.bincount(examples.values, score_grad[rows], num_features) + l1_penalty
        grad[(weights == 0) & (grad > 0)] = 0
        weight_accumulator += grad**2
        weights = np.maximum(
            weights - _WEIGHT_STEP * grad / np.sqrt(weight_accumulator), 0
        )

        grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        param_accumulator += grad**2
        threshold_params -= _THRESHOLD_STEP * grad / np.sqrt(param_accumulator)
    return weights, _params_to_thresholds(threshold_params)


def compute_gradients(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log likelihood's gradients with respect to the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[grades], bounds[grades + 1]
    prob_above = _sigmoid(scores - upper)
    prob_below = _sigmoid(lower - scores)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    lower_terms = np.bincount(grades, prob_below + gap_term, len(bounds))
    upper_terms = np.bincount(grades + 1, prob_above + gap_term, len(bounds))
    return prob_above - prob_below, (lower_terms - upper_terms)[1:-1]


def _params_to_thresholds(params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(params[0], np.exp(params[1:])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
