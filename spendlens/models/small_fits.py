"""In-memory model fitting for one ledger's monthly rows. ``per_ledger`` distributes it across Spark tasks."""

from __future__ import annotations

import numpy as np

# Maximum number of array elements processed per batch while growing a forest.
_STEP_ELEMENTS = 2_000_000


def exact_least_squares(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, scale: int = 1
) -> np.ndarray:
    """Predict ``x_test`` using minimum-norm least squares with an intercept.

    All arrays hold Python integers (the true values times ``scale``), so the arithmetic is exact.
    With about as many months as features, floating point could not distinguish a collinear feature
    from a nearly collinear one.
    """
    num_rows = len(y)
    x_sum = x.sum(axis=0)
    y_sum = y.sum()
    scatter = num_rows * (x.T @ x) - np.outer(x_sum, x_sum)
    rhs = num_rows * (x.T @ y) - x_sum * y_sum
    weights, denominator, pivot_cols = _solve_fraction_free(scatter, rhs)
    if len(pivot_cols) < len(rhs):
        # Rank-deficient: the minimum-norm solution lies in the span of the independent columns.
        basis = scatter[:, pivot_cols]
        basis_coeffs, denominator, _ = _solve_fraction_free(
            basis.T @ basis, rhs[pivot_cols]
        )
        weights = basis @ basis_coeffs
    scaled_predictions = y_sum * denominator + (num_rows * x_test - x_sum) @ weights
    return scaled_predictions / (num_rows * denominator * scale)


def _solve_fraction_free(
    matrix: np.ndarray, rhs: np.ndarray
) -> tuple[np.ndarray, int, list[int]]:
    """Solve a positive semi-definite system by fraction-free (Bareiss) elimination.

    Returns the numerators of one solution, their common denominator and the pivot column indices.
    """
    augmented = np.column_stack([matrix, rhs])
    denominator, pivot_cols = 1, []
    for k in range(len(rhs)):
        if pivot := augmented[k, k]:
            trailing = np.s_[k + 1 :]
            eliminated = pivot * augmented[trailing, trailing] - np.outer(
                augmented[trailing, k], augmented[k, trailing]
            )
            augmented[trailing, trailing] = eliminated // denominator
            denominator = pivot
            pivot_cols.append(k)
    numerators = np.zeros(len(rhs), dtype=object)
    for k in reversed(pivot_cols):
        numerators[k] = (
            denominator * augmented[k, -1] - augmented[k, :-1] @ numerators
        ) // augmented[k, k]
    return numerators, denominator, pivot_cols


def bagged_trees(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, trees: int, seed: int
) -> np.ndarray:
    """Predict ``x_test`` by averaging fully grown regression trees fitted on bootstrap samples.

    All trees are grown together, and only along branches that a test row reaches. Each node is a row
    of ``weights`` (its bootstrap count per month) and a row of ``test_mask`` (the test rows reaching it).
    """
    rng = np.random.default_rng(seed)
    bootstrap_counts = rng.multinomial(
        len(y), np.full(len(y), 1 / len(y)), size=trees
    ).astype(float)
    stack = [(bootstrap_counts, np.ones((trees, len(x_test)), dtype=bool))]
    batch_size = max(1, _STEP_ELEMENTS // x.size)
    prediction_sums = np.zeros(len(x_test))
    while stack:
        weights, test_mask = stack.pop()
        feature, threshold, has_split = _best_splits(x, y, weights, rng)
        prediction_sums += (weights @ y / weights.sum(axis=1))[~has_split] @ test_mask[
            ~has_split
        ]
        train_left = x.T[feature] <= threshold[:, None]
        test_left = x_test.T[feature] <= threshold[:, None]
        weights = np.vstack(
            [(weights * train_left)[has_split], (weights * ~train_left)[has_split]]
        )
        test_mask = np.vstack(
            [(test_mask & test_left)[has_split], (test_mask & ~test_left)[has_split]]
        )
        active_nodes = np.flatnonzero(test_mask.any(axis=1))
        for start in range(0, len(active_nodes), batch_size):
            batch = active_nodes[start : start + batch_size]
            stack.append((weights[batch], test_mask[batch]))
    return np.clip(prediction_sums / trees, y.min(), y.max())


def _best_splits(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per node, the feature and threshold minimising squared error, and whether a split exists."""
    order = np.argsort(x, axis=0, kind="stable")
    sorted_x = np.take_along_axis(x, order, axis=0)
    # Only split between distinct values. Arrays below are indexed by (sorted month, feature, node).
    can_split = np.vstack(
        [sorted_x[:-1] < sorted_x[1:], np.zeros(x.shape[1], dtype=bool)]
    )
    node_size = weights.sum(axis=1)
    residuals = weights.T * (y[:, None] - weights @ y / node_size)
    left_size = weights.T[order].cumsum(axis=0)
    left_sum = residuals[order].cumsum(axis=0)
    size_product = left_size * (node_size - left_size) * can_split[:, :, None]
    gain = np.divide(
        left_sum**2,
        size_product,
        out=np.full_like(size_product, -1.0),
        where=size_product > 0,
    )

    # Several features often split a small node equally well, so break ties at random.
    feature_gain = gain.max(axis=0)
    best_gain = feature_gain.max(axis=0)
    is_tied = np.isclose(feature_gain, best_gain, rtol=1e-9, atol=0)
    feature = np.argmax(is_tied * (1 + rng.random(is_tied.shape)), axis=0)

    node_idx = np.arange(len(weights))
    split_value = sorted_x[gain[:, feature, node_idx].argmax(axis=0), feature][:, None]
    feature_values = x.T[feature]
    in_node = weights > 0
    left_max = np.max(
        feature_values,
        axis=1,
        where=in_node & (feature_values <= split_value),
        initial=x.min(),
    )
    right_min = np.min(
        feature_values,
        axis=1,
        where=in_node & (feature_values > split_value),
        initial=x.max(),
    )
    midpoint = (left_max + right_min) / 2
    return feature, np.where(midpoint < right_min, midpoint, left_max), best_gain >= 0
