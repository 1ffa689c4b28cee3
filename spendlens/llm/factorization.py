"""A second-order factorization machine for binary classification (Rendle, 2010)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from spendlens.llm.arrays import distinct

_BATCH_SIZE = 128
_MIN_STEPS = 600
_RATE, _FACTOR_RATE = 1.0, 0.2

# Pairs far outnumber features and are more prone to spurious correlations, so factors are regularized more.
_FACTOR_PENALTY = 2


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in COO format, with ones at the distinct coordinates ``(rows[n], columns[n])``."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def transposed(self) -> SparseBinaryMatrix:
        return SparseBinaryMatrix(self.columns, self.rows, self.shape[::-1])

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        if values.ndim == 1:
            return np.bincount(
                self.rows, values.astype(np.float64)[self.columns], self.shape[0]
            )
        active_entries = np.flatnonzero(
            (_squared_row_norms(values) > 0).take(self.columns)
        )
        pruned = SparseBinaryMatrix(
            self.rows.take(active_entries),
            self.columns.take(active_entries),
            self.shape,
        )
        shape = values.shape[1], self.shape[0]
        return (
            np.array([pruned @ column for column in values.T], values.dtype)
            .reshape(shape)
            .T
        )


@dataclass
class FactorizationMachine:
    """Models log odds as a bias, a linear weight per active feature, and a factor dot product per active pair."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self,
        features: np.ndarray | SparseBinaryMatrix,
        factor_sums: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the positive-class probability for each binary feature row, reusing ``factor_sums`` if given."""
        factor_sums = features @ self.factors if factor_sums is None else factor_sums
        linear_terms = self.weights - 0.5 * _squared_row_norms(self.factors)
        log_odds = (
            self.bias + features @ linear_terms + 0.5 * _squared_row_norms(factor_sums)
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_factorization_machine(
    get_features: Callable[[int], np.ndarray],
    labels: np.ndarray,
    feature_counts: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    epochs: int,
    seed: int,
) -> FactorizationMachine:
    """Minimize log loss over shuffled mini-batches, updating only the features active in each batch.

    ``get_features`` returns an example's distinct features, and ``feature_counts`` holds the number of examples
    per feature. ``penalties`` sets each feature's regularization strength: L1 on its weight, L2 on its factors
    and, after a warm-up that lets real interactions emerge, group lasso on its factors too. Uninformative
    features therefore end at exactly zero, so even thousands of them in one row add no noise.
    """
    rng = np.random.default_rng(seed)
    n_features = len(penalties)
    n_examples = len(labels)
    prior = np.log((labels.sum() + 0.5) / (n_examples - labels.sum() + 1))
    if not n_examples:
        return FactorizationMachine(
            np.float32([prior]), np.zeros(n_features), np.zeros((n_features, rank))
        )
    n_steps = max(epochs * n_examples // _BATCH_SIZE, _MIN_STEPS)
    order = np.concatenate(
        [
            rng.permutation(n_examples)
            for _ in range(n_steps * _BATCH_SIZE // n_examples + 1)
        ]
    )
    # Split each feature's L2 factor penalty across the examples that contain it.
    decays = (_FACTOR_PENALTY * penalties / (feature_counts * _BATCH_SIZE)).astype(
        np.float32
    )
    penalties = (penalties / n_examples).astype(np.float32)
    bias_opt = _FTRLOptimizer(np.float32([[prior]]), _RATE)
    weight_opt = _FTRLOptimizer(np.zeros((n_features, 1), np.float32), _RATE)
    # The many rare features of a long row get correlated updates and would overshoot at the full learning rate.
    rate_scales = np.minimum(feature_counts * _BATCH_SIZE / n_examples, 1).astype(
        np.float32
    )
    factor_opt = _FTRLOptimizer(
        0.01
        * rate_scales[:, None]
        * rng.standard_normal((n_features, rank), np.float32),
        _FACTOR_RATE * rate_scales,
    )
    bias_index = np.arange(1)
    feature_to_column = np.zeros(n_features, np.int64)

    def build_model(
        completed_steps: int, feature_ids: np.ndarray
    ) -> FactorizationMachine:
        penalty = penalties[feature_ids]
        factors = factor_opt.values(
            feature_ids, penalty * max(completed_steps - 1 - n_steps // 3, 0)
        )
        return FactorizationMachine(
            bias_opt.values(bias_index)[0],
            weight_opt.values(feature_ids, penalty * completed_steps)[:, 0],
            factors,
        )

    for step, batch in enumerate(
        order[: n_steps * _BATCH_SIZE].reshape(n_steps, _BATCH_SIZE)
    ):
        feature_lists = [get_features(example) for example in batch]
        flat_features = np.concatenate(feature_lists)
        active_ids = distinct(flat_features).astype(np.int64)
        feature_to_column[active_ids] = np.arange(len(active_ids))
        columns = feature_to_column.take(flat_features)
        inputs = SparseBinaryMatrix(
            np.repeat(np.arange(_BATCH_SIZE), list(map(len, feature_lists))),
            columns,
            (_BATCH_SIZE, len(active_ids)),
        )
        model = build_model(step, active_ids)
        inputs_t = inputs.transposed()
        factor_sums = inputs @ model.factors
        errors = (
            (model.probabilities(inputs, factor_sums) - labels[batch]) / _BATCH_SIZE
        ).astype(np.float32)[:, None]
        weight_grads = inputs_t @ errors
        decay = (decays[active_ids] * np.bincount(columns).astype(np.float32))[:, None]
        # Clip per-example gradients to unit norm, or one long row could outweigh the penalties on all its features.
        example_grads = errors * factor_sums
        example_grads /= np.maximum(
            _BATCH_SIZE * np.sqrt(_squared_row_norms(example_grads)), 1
        )[:, None]
        factor_opt.step(
            active_ids,
            model.factors,
            inputs_t @ example_grads + (decay - weight_grads) * model.factors,
        )
        weight_opt.step(active_ids, model.weights[:, None], weight_grads)
        bias_opt.step(bias_index, model.bias[:, None], errors.sum(keepdims=True))
    return build_model(n_steps, np.arange(n_features))


def _squared_row_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


class _FTRLOptimizer:
    """Follow-the-regularized-leader (FTRL) optimizer for a matrix, with per-row learning rates and penalties.

    A row stays zero while the norm of its accumulated gradient is below its accumulated penalty. Values
    are computed lazily from those two sums, so a step can skip the rows that have no gradient.
    """

    def __init__(self, start: np.ndarray, learning_rates: np.ndarray | float):
        self._rates = np.full(len(start), learning_rates, np.float32)
        self._squares = np.full(len(start), 1e-4, np.float32)
        self._pull = start * (np.sqrt(self._squares) / self._rates)[:, None]

    def values(self, rows: np.ndarray, penalties: np.ndarray | float = 0) -> np.ndarray:
        params = self._pull.take(rows, axis=0)
        shrinkage = np.maximum(
            1 - penalties / (np.sqrt(_squared_row_norms(params)) + 1e-12), 0
        )
        params *= (shrinkage * self._rates[rows] / np.sqrt(self._squares[rows]))[
            :, None
        ]
        return params

    def step(self, rows: np.ndarray, values: np.ndarray, gradient: np.ndarray) -> None:
        prev_squares = self._squares[rows]
        self._squares[rows] = squares = prev_squares + _squared_row_norms(gradient)
        accumulator = self._pull.take(rows, axis=0)
        accumulator += ((np.sqrt(squares) - np.sqrt(prev_squares)) / self._rates[rows])[
            :, None
        ] * values
        accumulator -= gradient
        if accumulator.size:
            # NumPy scatters rows several times faster when each is viewed as a single void element.
            self._pull.view(f"V{accumulator[0].nbytes}").put(
                rows, accumulator.view(f"V{accumulator[0].nbytes}")
            )
