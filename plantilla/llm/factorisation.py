"""A factorisation machine for binary classification (Rendle, "Factorization Machines", 2010).

Each pairwise feature interaction is the inner product of two latent vectors. The sum over all
pairs equals (square of the sum - sum of the squares) / 2, so it is computed in linear time.
"""

from collections.abc import Sequence
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.1
_REG_PARAM = 1e-4
# Initial sum of squared gradients for AdaGrad. It keeps updates small for rare features.
_INITIAL_ACCUMULATOR = 0.01


class SparseRows(NamedTuple):
    """A sparse matrix with `height` rows in coordinate (COO) format, without duplicate entries."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum `entry_values`, which has one value per stored entry, by row."""
        return np.bincount(self.rows, entry_values, self.height)


class FactorisationMachine(NamedTuple):
    """A fitted model. Each column of `weights` holds a feature's linear weight, then its factors.

    `places` optionally maps features to columns, so that zero-weight features can share a column.
    """

    weights: np.ndarray
    places: np.ndarray | None = None

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return each row's probability of class 1."""
        if self.places is not None:
            features = features._replace(columns=self.places[features.columns])
        return _forward(self.weights, features)[0]


def fit_factorisation_machine(
    batches: Sequence[tuple[SparseRows, np.ndarray]], width: int, rank: int, steps: int
) -> FactorisationMachine:
    """Minimise the log loss on (features, labels) batches with `steps` AdaGrad updates.

    Unseen features get zero weights. If there are no batches, the model always predicts 0.5.
    """
    rng = np.random.default_rng(0)
    weights = np.zeros((1 + rank, width), np.float32)
    accumulator = np.full_like(weights, _INITIAL_ACCUMULATOR)
    for features, _ in batches:
        weights[1:, features.columns] = rng.normal(
            0, 0.01, (rank, len(features.columns))
        )

    for features, labels in islice(cycle(batches), steps):
        columns, inverse = np.unique(features.columns, return_inverse=True)
        probabilities, terms, sums = _forward(weights, features)
        linear_grads = ((probabilities - labels) / len(labels))[
            features.rows
        ] * features.values
        entry_grads = [
            linear_grads,
            *(linear_grads * (sums[1:].take(features.rows, axis=1) - terms[1:])),
        ]
        gradient = [
            np.bincount(inverse, grads) for grads in entry_grads
        ] + _REG_PARAM * weights[:, columns]
        accumulator[:, columns] += gradient**2
        weights[:, columns] -= (
            _LEARNING_RATE * gradient / np.sqrt(accumulator[:, columns])
        )
    return _compact(weights)


def _compact(weights: np.ndarray) -> FactorisationMachine:
    """Drop all-zero columns and map their features to a shared zero column at index 0."""
    is_nonzero = weights.any(axis=0)
    compacted = np.pad(weights.compress(is_nonzero, axis=1), ((0, 0), (1, 0)))
    return FactorisationMachine(
        compacted, is_nonzero.cumsum(dtype=np.int32) * is_nonzero
    )


def _forward(weights: np.ndarray, features: SparseRows) -> tuple[np.ndarray, ...]:
    """Return the probabilities, the weighted terms of each entry, and their row sums."""
    terms = weights.take(features.columns, axis=1) * features.values
    sums = np.array([features.row_sums(entry_values) for entry_values in terms])
    interactions = (sums[1:] ** 2).sum(axis=0) - features.row_sums(
        (terms[1:] ** 2).sum(axis=0)
    )
    return 0.5 + 0.5 * np.tanh((sums[0] + interactions / 2) / 2), terms, sums
