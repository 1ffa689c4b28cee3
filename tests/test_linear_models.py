"""Tests comparing the linear forecasters with reference least squares fits computed directly on all rows."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from spendlens.models import linear, small_fits
from spendlens.operators.features import ALL_FEATURES, FEATURES, LABEL
from spendlens.plans import forecasting
from spendlens.sources.storage import create_small_dataframe
from tests.support import (
    assert_same_rows,
    histories,
    get_expected_training_data,
    raw_rows,
    write_tables,
)


@pytest.fixture(params=["odd_book", "sample_book"])
def book(request):
    return request.getfixturevalue(request.param)


def to_matrix(rows, columns):
    return np.array([[row[column] for column in columns] for row in rows], dtype=float)


def fit(rows, features=FEATURES):
    x = to_matrix(rows, features)
    y = to_matrix(rows, [LABEL])[:, 0]
    weights = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-11)[0]
    return weights, y.mean() - x.mean(axis=0) @ weights


def compute_residuals(train, test, features=FEATURES):
    weights, intercept = fit(train, features)
    return (
        to_matrix(test, [LABEL])[:, 0] - to_matrix(test, features) @ weights - intercept
    )


def errors(residuals, places=2):
    mae = float(np.mean(np.abs(residuals)))
    rmse = float(np.sqrt(np.mean(np.square(residuals))))
    return {"mae": round(mae, places), "rmse": round(rmse, places)}


def get_train_test_split(dataset):
    rows = get_expected_training_data(dataset)
    return [
        [row for row in rows if row["split"] == split] for split in ("train", "test")
    ]


def test_pooled_coefficients_match_reference(spark, book):
    train, _ = get_train_test_split(book)
    weights, intercept = fit(train)
    expected = [
        {"term": term, "coefficient": float(value), "train_rows": len(train)}
        for term, value in zip([*FEATURES, "intercept"], [*weights, intercept])
    ]
    assert_same_rows(forecasting.fit_linear(spark, book.path), expected, tolerance=1e-8)


def test_collinear_and_constant_features_get_minimum_norm_weights(spark):
    points = [(1.0, 4.0), (2.0, 0.0), (5.0, 1.0), (7.0, 9.0)]
    rows = [(a, 2 * a, b, 0.1, 3 + 5 * a - b) for a, b in points]
    df = create_small_dataframe(
        spark, rows, f"a double, twice double, b double, same double, {LABEL} double"
    )
    model = linear.fit_linear(df.repartition(3), ["a", "twice", "b", "same"])
    assert model.weights == pytest.approx({"a": 1, "twice": 2, "b": -1, "same": 0})
    assert model.intercept == pytest.approx(3)


@pytest.mark.parametrize(
    "job", [forecasting.fit_linear, forecasting.retrain_forecaster]
)
def test_empty_training_set_raises(spark, tmp_path, job):
    three_months = raw_rows(*[{"txn_date": f"2025-{month}-1"} for month in (1, 2, 3)])
    with pytest.raises(ValueError, match="no train rows"):
        job(spark, write_tables(tmp_path, ledger_txns=three_months))


def test_held_out_errors_per_row_and_ledger(spark, book):
    train, test = get_train_test_split(book)
    residuals = compute_residuals(train, test).tolist()
    residuals_by_ledger = defaultdict(list)
    for row, residual in zip(test, residuals):
        residuals_by_ledger[row["ledger_id"]].append(residual)
    expected = [
        {
            "ledger_id": row["ledger_id"],
            "year_month": row["year_month"],
            "actual": row[LABEL],
            "predicted": round(row[LABEL] - residual, 2),
            "error": round(residual, 2),
            **{
                f"ledger_{name}": value
                for name, value in errors(residuals_by_ledger[row["ledger_id"]]).items()
            },
        }
        for row, residual in zip(test, residuals)
    ]
    assert_same_rows(forecasting.evaluate_model(spark, book.path), expected)


def test_errors_by_outlier_month(spark, odd_book):
    train, test = get_train_test_split(odd_book)
    expected = []
    for is_outlier in (False, True):
        rows = [row for row in test if row["target_is_outlier"] == is_outlier]
        residuals = compute_residuals(train, rows)
        expected.append(
            {
                "target_is_outlier": is_outlier,
                "test_rows": len(rows),
                "mean_actual": float(to_matrix(rows, [LABEL]).mean()),
                "mean_error": round(float(residuals.mean()), 2),
                **errors(residuals),
            }
        )
    result = forecasting.forecast_error_by_outlier_month(spark, odd_book.path)
    assert_same_rows(
        result.filter("model = 'Linear Regression'").drop("model"), expected
    )
    assert result.filter("mae BETWEEN abs(mean_error) AND rmse").count() == 4


def test_feature_set_trials(spark, book):
    train, test = get_train_test_split(book)
    feature_sets = [
        ALL_FEATURES,
        FEATURES,
        [f for f in FEATURES if f != "num_transactions"],
    ]
    row_counts = {"train_rows": len(train), "test_rows": len(test)}
    trials = [
        {
            "trial_no": n,
            "feature_count": len(features),
            **row_counts,
            **errors(compute_residuals(train, test, features)),
        }
        for n, features in enumerate(feature_sets, start=1)
    ]
    best = min(trials, key=lambda trial: trial["mae"])
    expected = [trial | {"is_best": trial is best} for trial in trials]
    assert_same_rows(forecasting.feature_set_trials(spark, book.path), expected)


def test_prune_collinear_features(spark, book):
    train, test = get_train_test_split(book)
    remaining = list(ALL_FEATURES)
    expected = []
    removed = None
    max_correlation = None
    while True:
        step = {
            "round_no": len(expected),
            "removed_feature": removed,
            "abs_correlation": max_correlation,
        }
        mae = errors(compute_residuals(train, test, remaining))["mae"]
        expected.append(step | {"feature_count": len(remaining), "mae": mae})
        correlations = (
            np.abs(np.corrcoef(to_matrix(train + test, remaining).T)).round(2).tolist()
        )
        max_correlation, drop_index = max(
            (correlations[a][b], b) for a, b in combinations(range(len(remaining)), 2)
        )
        if max_correlation <= 0.85:
            break
        removed = remaining.pop(drop_index)
    assert_same_rows(forecasting.prune_collinear_features(spark, book.path), expected)


def test_walk_forward_backtest_does_not_leak_future_labels(spark, book):
    rows = get_expected_training_data(book)
    expected = []
    for month in {row["year_month"] for row in rows}:
        test = [row for row in rows if row["year_month"] == month]
        if train := [row for row in rows if row["label_month"] <= month]:
            naive_mae = float(
                np.mean([abs(row[LABEL] - row["total_spend"]) for row in test])
            )
            fold_info = {
                "year_month": month,
                "train_rows": len(train),
                "test_rows": len(test),
            }
            expected.append(
                fold_info
                | errors(compute_residuals(train, test), places=12)
                | {"naive_mae": naive_mae}
            )
    assert_same_rows(
        forecasting.walk_forward_backtest(spark, book.path), expected, tolerance=1e-8
    )


def pseudo_inverse(matrix):
    """Compute the exact Moore-Penrose inverse of a matrix of fractions using Greville's column recursion."""
    inverse = np.zeros((0, len(matrix)), dtype=object)
    for k, column in enumerate(matrix.T):
        coefficients = inverse @ column
        residual = column - matrix[:, :k] @ coefficients if k else column
        if any(residual):
            row = residual / (residual @ residual)
        else:
            row = (
                coefficients @ inverse / (1 + coefficients @ coefficients)
                if k
                else residual
            )
        inverse = np.vstack([inverse - np.outer(coefficients, row), row])
    return inverse


def compute_exact_predictions(x, y, queries):
    x_mean = x.sum(axis=0) / Fraction(len(y))
    y_mean = y.sum() / Fraction(len(y))
    return y_mean + (queries - x_mean) @ (pseudo_inverse(x - x_mean) @ (y - y_mean))


@pytest.mark.parametrize("seed", range(30))
def test_exact_least_squares_at_any_rank(seed):
    rng = np.random.default_rng(seed)
    num_rows = rng.integers(1, 12)
    rank = rng.integers(1, 7)
    x = (rng.integers(-9, 9, (num_rows, rank)) @ rng.integers(-1, 2, (rank, 6))).astype(
        object
    )
    y = rng.integers(-99, 99, num_rows).astype(object)
    queries = rng.integers(-9, 9, (3, 6)).astype(object)
    expected = [float(value) for value in compute_exact_predictions(x, y, queries)]
    assert small_fits.exact_least_squares(x, y, queries).tolist() == expected


def compute_exact_features(month):
    values = {name: Fraction(str(month[name])) for name in ALL_FEATURES}
    for prefix in ("", "lag_"):
        values[f"{prefix}avg_transaction"] = (
            values[f"{prefix}total_spend"] / values[f"{prefix}num_transactions"]
        )
    return [values[name] for name in FEATURES]


def test_per_ledger_linear_forecast_matches_exact_solution(spark, book):
    expected = []
    for ledger_id, months in histories(book).items():
        test_rows = -((2 - len(months)) // 5)
        if (train_rows := len(months) - 2 - test_rows) > 0:
            x = np.array([compute_exact_features(month) for month in months[1:]])
            y = np.array([Fraction(str(month["total_spend"])) for month in months[2:]])
            *test_predictions, forecast = compute_exact_predictions(
                x[:train_rows], y[:train_rows], x[train_rows:]
            )
            expected.append(
                {
                    "ledger_id": ledger_id,
                    "train_rows": train_rows,
                    "test_rows": test_rows,
                    "forecast_month": months[-1]["following_month"],
                    "predicted": float(round(forecast, 2)),
                    "mae": float(
                        round(
                            sum(abs(y[train_rows:] - test_predictions)) / test_rows, 2
                        )
                    ),
                }
            )
    assert_same_rows(forecasting.per_ledger_linear_forecast(spark, book.path), expected)
