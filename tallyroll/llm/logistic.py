"""Logistic regression on a bounded sample, for hashed feature sets and score calibration."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tallyroll.llm.ragged import flatten_bytes

N_FEATURES = 2**18
BIAS_INDEX = 0
BLOCK_ROWS = 1_000


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class FeatureSets:
    """Sparse rows of feature indices. Every row contains ``BIAS_INDEX``, so none is empty."""

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view over a binary column of packed unsigned 32-bit integers."""
        data, offsets = flatten_bytes(column)
        return cls(data.view(np.uint32), offsets // 4)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each row."""
        sums = np.zeros(len(self.offsets) - 1)
        for row_slice, features, offsets in self._blocks():
            sums[row_slice] = np.add.reduceat(weights.take(features), offsets[:-1])
        return sums

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each feature, sum ``values`` over the rows that contain it."""
        sums = np.zeros(N_FEATURES)
        for row_slice, features, offsets in self._blocks():
            sums += np.bincount(
                features, np.repeat(values[row_slice], np.diff(offsets)), N_FEATURES
            )
        return sums

    def _blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield rows in blocks to limit the size of temporary arrays."""
        for start in range(0, len(self.offsets) - 1, BLOCK_ROWS):
            offsets = self.offsets[start : start + BLOCK_ROWS + 1]
            features = self.features[offsets[0] : offsets[-1]]
            yield slice(start, start + BLOCK_ROWS), features, offsets - offsets[0]


def fit_weights(
    feature_sets: FeatureSets, labels: np.ndarray, ridge: float = 4.0
) -> np.ndarray:
    """Fit ridge logistic regression with each feature scaled by its naive Bayes log-count ratio.

    Scaling lets a rare, discriminative word influence the score of a long text (Wang and Manning,
    "Baselines and Bigrams", 2012). The ratio is squared to suppress the many spurious
    associations that arise when there are few labels.
    """
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    smoothing = 1 / min(positive_rate, 1 - positive_rate)
    positive = feature_sets.totals(labels) / positive_rate
    negative = feature_sets.totals(1 - labels) / (1 - positive_rate)
    scales = np.log((positive + smoothing) / (negative + smoothing)) ** 2
    scales[BIAS_INDEX] = 3.0
    active_indices = np.flatnonzero(scales)

    def expand_weights(coefficients: np.ndarray) -> np.ndarray:
        weights = np.zeros(N_FEATURES)
        weights[active_indices] = coefficients * scales[active_indices]
        return weights

    def loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        value, errors = _log_loss(
            feature_sets.margins(expand_weights(coefficients)), labels
        )
        gradient = feature_sets.totals(errors)[active_indices] * scales[active_indices]
        return (
            value + ridge * coefficients @ coefficients / 2,
            gradient + ridge * coefficients,
        )

    return expand_weights(_minimize_lbfgs(loss, len(active_indices))).astype(np.float32)


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling, returning one coefficient per score column followed by the intercept."""
    inputs = np.column_stack((scores, np.ones(len(labels))))
    n_positives = labels.sum()
    smoothed_labels = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )

    def loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        value, errors = _log_loss(inputs @ coefficients, smoothed_labels)
        return (
            value + 0.01 * coefficients @ coefficients / 2,
            errors @ inputs + 0.01 * coefficients,
        )

    return _minimize_lbfgs(loss, inputs.shape[1])


def apply_calibration(scores: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Convert rows of scores to log odds using the coefficients from :func:`fit_calibration`."""
    return np.column_stack((scores, np.ones(len(scores)))) @ coefficients


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    return (np.logaddexp(0, logits) - labels * logits).sum(), sigmoid(logits) - labels


def _minimize_lbfgs(
    loss: Callable, n_params: int, max_iterations: int = 30, history_size: int = 6
) -> np.ndarray:
    """Run L-BFGS from zero on a strictly convex ``loss`` that returns (value, gradient)."""
    params, history = np.zeros(n_params), []
    value, gradient = loss(params)
    for _ in range(max_iterations):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        step, grad_delta = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step

        while (trial := loss(params + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 2
        if trial[0] >= value:
            break
        history = [*history, (direction, trial[1] - gradient)][-history_size:]
        params, (value, gradient) = params + direction, trial
    return params
