"""Ordinary least squares on the pooled data of all ledgers.

Spark reduces the rows to their means and co-moments in one aggregation, and the weights are solved
from that small matrix. Any feature subset can then be fitted without another pass over the data.
MLlib's solver is not used because it does not return the minimum-norm solution when several exist.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.features import FEATURES, LABEL, explode_column_pairs
from spendlens.vocabulary import Keys

# Eigenvalues below this fraction of the largest (on standardised features) are treated as rounding noise.
_RANK_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: an intercept plus a weighted sum of features."""

    name = "Linear Regression"

    weights: dict[str, float]
    intercept: float
    train_rows: int

    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        terms = [F.col(feature) * weight for feature, weight in self.weights.items()]
        return sum(terms, F.lit(self.intercept))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unrounded ``prediction`` column."""
        return df.withColumn("prediction", self.prediction())

    def importances(self) -> dict[str, float]:
        """Return each feature's signed, unstandardised weight, rounded to 2 decimals."""
        return {
            feature: round(weight, 2) + 0.0 for feature, weight in self.weights.items()
        }


@dataclass(frozen=True)
class CoMoments:
    """Sufficient statistics for least squares. Statistics of two datasets can be merged with ``+``."""

    columns: tuple[str, ...]
    rows: int
    means: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: CoMoments) -> CoMoments:
        row_count = self.rows + other.rows
        mean_delta = other.means - self.means
        between_scatter = np.outer(mean_delta, mean_delta) * (
            self.rows * other.rows / row_count
        )
        means = self.means + mean_delta * (other.rows / row_count)
        return CoMoments(
            self.columns,
            row_count,
            means,
            self.scatter + other.scatter + between_scatter,
        )

    def fit(self, features: Sequence[str] = FEATURES) -> LinearModel:
        """Fit a least-squares model of the label on ``features``, with an intercept."""
        feature_idx = [self.columns.index(feature) for feature in features]
        label_idx = self.columns.index(LABEL)
        weights = _solve_min_norm(
            self.scatter[np.ix_(feature_idx, feature_idx)],
            self.scatter[feature_idx, label_idx],
        )
        intercept = self.means[label_idx] - self.means[feature_idx] @ weights
        return LinearModel(
            dict(zip(features, weights.tolist())), float(intercept), self.rows
        )


def fit_linear(train_df: DataFrame, features: Sequence[str] = FEATURES) -> LinearModel:
    """Fit a model of next month's spending, using the minimum-norm solution if several exist."""
    return co_moments(train_df, features).fit(features)


def co_moments(train_df: DataFrame, features: Sequence[str] = FEATURES) -> CoMoments:
    """Compute the co-moments of the features and the label. Raises ``ValueError`` on empty input."""
    moments_by_group = grouped_co_moments(train_df, features, keys=())
    if not moments_by_group:
        raise ValueError(
            "no train rows: a ledger needs four complete months to give one"
        )
    return moments_by_group[()]


def grouped_co_moments(
    df: DataFrame, features: Sequence[str], keys: Keys
) -> dict[tuple, CoMoments]:
    """Compute ``co_moments`` per group. Collects to the driver, so ``keys`` must be low-cardinality, e.g. months."""
    columns = (*features, LABEL)
    pair_stats_df = (
        explode_column_pairs(df, columns, keys)
        .groupBy(*keys, "a", "b")
        .agg(
            F.count("*").alias("rows"),
            F.covar_pop("x", "y").alias("covariance"),
            F.avg("x").alias("mean"),
            F.when(F.min("x") == F.max("x"), F.min("x")).alias("constant"),
        )
    )
    stats_by_group = defaultdict(list)
    for pair in pair_stats_df.collect():
        stats_by_group[tuple(pair[key] for key in keys)].append(pair)
    return {
        group: _assemble_co_moments(columns, pair_stats)
        for group, pair_stats in stats_by_group.items()
    }


def _assemble_co_moments(columns: tuple[str, ...], pair_stats: list) -> CoMoments:
    """Build ``CoMoments`` from pairwise statistics, keeping constant columns free of rounding noise."""
    means = np.zeros(len(columns))
    scatter = np.zeros((len(columns), len(columns)))
    constants = {
        pair.a: pair.constant for pair in pair_stats if pair.constant is not None
    }
    for pair in pair_stats:
        means[pair.a] = constants.get(pair.a, pair.mean)
        if pair.a not in constants and pair.b not in constants:
            scatter[pair.a, pair.b] = scatter[pair.b, pair.a] = (
                pair.covariance * pair.rows
            )
    return CoMoments(columns, pair_stats[0].rows, means, scatter)


def _solve_min_norm(scatter: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of the normal equations.

    The rank is determined on standardised features, so that it does not depend on their units. The
    null-space component is then projected out in the features' original units.
    """
    weights = np.zeros(len(rhs))
    non_constant = np.flatnonzero(np.diag(scatter) > 0)
    if non_constant.size:
        scale = np.sqrt(np.diag(scatter)[non_constant])
        eigvals, eigvecs = np.linalg.eigh(
            scatter[np.ix_(non_constant, non_constant)] / np.outer(scale, scale)
        )
        is_nonzero = eigvals > _RANK_TOLERANCE * eigvals[-1]
        eigvecs = eigvecs / scale[:, None]
        solution = eigvecs[:, is_nonzero] @ (
            eigvecs[:, is_nonzero].T @ rhs[non_constant] / eigvals[is_nonzero]
        )
        null_basis, _ = np.linalg.qr(eigvecs[:, ~is_nonzero])
        weights[non_constant] = solution - null_basis @ (null_basis.T @ solution)
    return weights
