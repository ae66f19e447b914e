"""A calibrated logistic classifier over sets of features, small enough to fit on a bounded sample and to broadcast."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wardlight.llm.words import counts_to_offsets, slices_by_size, sorted_unique

Sets = pa.Array | pa.ChunkedArray

# Critical value for a G-test with one degree of freedom at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
_NEWTON_STEPS = 12
_INNER_STEPS = 8
_MEMBER_BATCH_SIZE = 250_000


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of a positive label, with add-one smoothing to keep the result finite."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


class _SparseFeatureMatrix:
    """Sparse binary matrix of sets by ``features``, stored in chunks that take two bytes per entry."""

    def __init__(self, sets: Sets, features: np.ndarray):
        feature_index = pd.Index(features)
        self._sets = len(sets)
        self._features = len(features)
        self._pieces = []
        for chunk in slices_by_size(sets, _MEMBER_BATCH_SIZE):
            columns = feature_index.get_indexer(pc.list_flatten(sets[chunk]).to_numpy())
            counts = np.diff(
                counts_to_offsets(columns >= 0)[
                    counts_to_offsets(pc.list_value_length(sets[chunk]).to_numpy())
                ]
            )
            self._pieces.append(
                (
                    chunk,
                    counts,
                    columns[columns >= 0].astype(np.min_scalar_type(len(features))),
                )
            )

    def sum_by_set(self, feature_values: np.ndarray) -> np.ndarray:
        """For each set, sum ``feature_values`` over the features it contains."""
        sums = np.zeros(self._sets)
        for chunk, counts, columns in self._pieces:
            sums[chunk][counts > 0] = np.add.reduceat(
                feature_values.take(columns), counts_to_offsets(counts[counts > 0])[:-1]
            )
        return sums

    def sum_by_feature(self, set_values: np.ndarray) -> np.ndarray:
        """For each feature, sum ``set_values`` over the sets that contain it."""
        sums = np.zeros(self._features)
        for chunk, counts, columns in self._pieces:
            sums += np.bincount(
                columns, set_values[chunk].repeat(counts), self._features
            )
        return sums


def _holders(sets: Sets, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct features and their document frequencies in each of the two classes."""
    features = np.empty(0, np.int32)
    doc_freqs = np.empty((2, 0), np.int32)
    for chunk in slices_by_size(sets, _MEMBER_BATCH_SIZE):
        members = pc.list_flatten(sets[chunk]).to_numpy()
        classes = (
            labels[chunk]
            .astype(np.intp)
            .repeat(pc.list_value_length(sets[chunk]).to_numpy())
        )
        prev_features = features
        features = sorted_unique(np.concatenate([features, members]))
        prev_doc_freqs = doc_freqs
        doc_freqs = np.zeros((2, len(features)), np.int32)
        doc_freqs[:, np.searchsorted(features, prev_features)] = prev_doc_freqs
        for label, counts in enumerate(doc_freqs):
            np.add.at(
                counts,
                np.searchsorted(features, np.sort(members[classes == label])),
                np.int32(1),
            )
    return features, doc_freqs


def _select_features(sets: Sets, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Select features by a G-test against the label and return them with the log-ratios of their per-class rates."""
    features, doc_freqs = _holders(sets, labels)
    is_repeated = doc_freqs.sum(axis=0) > 1
    class_sizes = np.array([[np.sum(~labels)], [np.sum(labels)]])
    features = features[is_repeated]
    doc_freqs = doc_freqs[:, is_repeated]
    g_statistic = np.zeros(len(features))
    for cells in (doc_freqs, class_sizes - doc_freqs):
        pooled_rate = cells.sum(axis=0) / max(1, len(labels))
        for observed, class_size in zip(cells, class_sizes):
            g_statistic += (
                2
                * observed
                * np.log(
                    np.maximum(observed, 1) / np.maximum(pooled_rate * class_size, 1e-9)
                )
            )
    is_significant = g_statistic > _CHI_SQUARED_THRESHOLD
    rates = (doc_freqs[:, is_significant] + (class_sizes + 1) / (len(labels) + 2)) / (
        class_sizes + 1
    )
    return features[is_significant], np.log(rates[1] / rates[0])


def _fit_logistic_regression(
    matvec: Callable, rmatvec: Callable, targets: np.ndarray, prior_mean: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by Newton-CG, with a unit-variance Gaussian prior centred on ``prior_mean``.

    ``matvec`` multiplies by the design matrix and ``rmatvec`` by its transpose.
    """

    def loss(weights: np.ndarray) -> float:
        margins = matvec(weights)
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + np.sum((weights - prior_mean) ** 2) / 2
        )

    weights = prior_mean
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(matvec(weights))
        step, residual = (
            np.zeros(len(prior_mean)),
            rmatvec(targets - probs) + prior_mean - weights,
        )
        direction = residual
        residual_sq = residual @ residual
        for _ in range(_INNER_STEPS):
            if residual_sq < 1e-8:
                break
            hessian_product = (
                rmatvec(probs * (1 - probs) * matvec(direction)) + direction
            )
            step_size = residual_sq / (direction @ hessian_product)
            step, residual = (
                step + step_size * direction,
                residual - step_size * hessian_product,
            )
            direction = residual + (residual @ residual) / residual_sq * direction
            residual_sq = residual @ residual
        prev_loss = loss(weights)
        weights = next(
            (
                candidate
                for n in range(10)
                if loss(candidate := weights + step / 2**n) <= prev_loss
            ),
            weights,
        )
    return weights


@dataclass(frozen=True)
class SetClassifier:
    """Linear classifier whose log-odds are ``bias`` plus the ``weights`` of the ``features`` present in a set."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, sets: Sets, labels: np.ndarray) -> Self:
        """Fit a logistic regression on features scaled by their naive Bayes log-ratios (Wang and Manning, 2012)."""
        features, log_ratios = _select_features(sets, labels)
        matrix = _SparseFeatureMatrix(sets, features)

        def matvec(weights: np.ndarray) -> np.ndarray:
            return matrix.sum_by_set(weights[:-1] * log_ratios) + weights[-1]

        def rmatvec(errors: np.ndarray) -> np.ndarray:
            return np.append(matrix.sum_by_feature(errors) * log_ratios, errors.sum())

        weights = _fit_logistic_regression(
            matvec,
            rmatvec,
            labels,
            np.append(np.zeros(len(features)), prior_log_odds(labels)),
        )
        return cls(features, weights[:-1] * log_ratios, weights[-1])

    def log_odds(self, sets: Sets) -> np.ndarray:
        """Return the log-odds of a positive label for each set."""
        return (
            _SparseFeatureMatrix(sets, self.features).sum_by_set(self.weights)
            + self.bias
        )

    def calibrated(self, sets: Sets, labels: np.ndarray) -> Self:
        """Return a copy calibrated on held-out data by Platt scaling (Platt, 1999). Small samples change it little."""
        design = np.column_stack([self.log_odds(sets), np.ones(len(labels))])
        targets = np.where(
            labels, 1 - 1 / (labels.sum() + 2), 1 / (np.sum(~labels) + 2)
        )
        slope, intercept = _fit_logistic_regression(
            design.dot, design.T.dot, targets, np.array([1.0, 0.0])
        )
        return type(self)(
            self.features, self.weights * slope, self.bias * slope + intercept
        )
