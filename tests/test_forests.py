"""Tests for the random forest models: held-out accuracy, reproducibility and persistence."""

import statistics

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from spendlens.models import per_ledger, small_fits
from spendlens.models.forest import ModelStore, fit_forest
from spendlens.operators import features
from spendlens.operators.features import FEATURES, LABEL
from spendlens.plans import forecasting, inputs
from spendlens.sources.storage import Folder, materialize
from tests.support import (
    assert_same_rows,
    column,
    get_file_mtimes,
    histories,
    get_expected_training_data,
    collect_as_dicts,
)


@pytest.fixture(scope="module")
def dataset(spark, odd_book):
    return materialize(
        features.forecast_dataset(inputs.load_monthly_history(spark, odd_book.path))
    )


@pytest.fixture(scope="module")
def model(dataset):
    return fit_forest(features.train_rows(dataset))


def make_synthetic_months(spark, columns):
    """Build one monthly row for each of 3,000 ledgers, keyed by ``id``. Unspecified features default to 1."""
    keys = {"ledger_id": F.col("id"), "year_month": F.expr("DATE '2025-01-01'")}
    return spark.range(3000).withColumns(
        keys | dict.fromkeys(FEATURES, F.lit(1)) | columns
    )


def test_forest_beats_mean_baseline_on_held_out_months(spark, sample_book):
    months = get_expected_training_data(sample_book)
    labels = [row[LABEL] for row in months if row["split"] == "train"]
    scored = collect_as_dicts(forecasting.retrain_forecaster(spark, sample_book.path))
    assert sorted(
        (row["ledger_id"], row["year_month"], row["actual"]) for row in scored
    ) == sorted(
        (row["ledger_id"], row["year_month"], row[LABEL])
        for row in months
        if row["split"] == "test"
    )
    assert all(min(labels) <= row["predicted"] <= max(labels) for row in scored)
    baseline_error = statistics.median(
        abs(row["actual"] - statistics.mean(labels)) for row in scored
    )
    assert statistics.median(abs(row["error"]) for row in scored) < baseline_error / 2


def test_training_is_independent_of_row_order_and_partitioning(dataset, model):
    retrained = fit_forest(
        features.train_rows(dataset).orderBy(F.desc("year_month")).repartition(5)
    )
    assert_same_rows(retrained.predict(dataset), model.predict(dataset), tolerance=0)


def test_large_training_set_is_range_partitioned_by_spend_evenly_and_deterministically(
    spark, monkeypatch
):
    def collect_labels_by_partition(_, train_df):
        grouped = (
            train_df.select(F.spark_partition_id().alias("task"), LABEL)
            .toPandas()
            .groupby("task")
        )
        return [list(labels) for _, labels in grouped[LABEL]]

    monkeypatch.setattr(RandomForestRegressor, "fit", collect_labels_by_partition)
    spend = F.expr("if(id % 3 = 0, 4096, pow(2, id % 11))")
    months_df = make_synthetic_months(
        spark, {"rolling_3m_spend": spend, LABEL: spend + F.col("id") / 10_000}
    )
    two_years = F.expr("sequence(year_month, DATE '2026-12-01', INTERVAL 1 MONTH)")
    months_df = months_df.withColumn("year_month", F.explode(two_years))
    partitions = fit_forest(months_df).trees
    assert sum(map(len, partitions)) == 72_000 and max(
        map(len, partitions)
    ) < 1.1 * min(map(len, partitions))
    spend_values = [int(label) for partition in partitions for label in partition]
    assert spend_values == sorted(spend_values)
    assert fit_forest(months_df.repartition(5)).trees == partitions


def test_trees_differ_on_tiny_datasets_and_empty_trees_are_ignored(spark):
    nine_row_df = make_synthetic_months(
        spark, {"month": F.col("id"), LABEL: F.expr("if(id = 8, 1000, 100)")}
    ).where("id < 9")
    assert (
        500
        < fit_forest(nine_row_df)
        .predict(nine_row_df.where("id = 8"))
        .first()
        .prediction
        < 900
    )

    two_row_df = make_synthetic_months(spark, {LABEL: F.expr("1000 + 100 * id")}).where(
        "id < 2"
    )
    model = fit_forest(two_row_df)
    tree_predictions = [
        tree.predict(Vectors.dense([1.0] * 9)) for tree in model.trees.trees
    ]
    assert 0 < tree_predictions.count(0) == 100 - model.grown_trees
    assert model.predict(two_row_df).first().prediction == pytest.approx(
        statistics.mean(filter(None, tree_predictions))
    )


def test_features_are_not_rounded(spark):
    spend = F.expr("if(id % 2 = 0, 7600, 8400)")
    months_df = make_synthetic_months(spark, {"rolling_3m_spend": spend, LABEL: spend})
    model = fit_forest(months_df)
    assert model.predict(months_df).where(f"abs(prediction - {LABEL}) > 0.01").isEmpty()
    assert model.importances()["rolling_3m_spend"] == 1


def test_max_depth_is_configurable_and_defaults_higher_for_single_ledger(
    dataset, model
):
    train_df = features.train_rows(dataset)
    assert model.trees.getMaxDepth() == 10
    assert fit_forest(train_df.where("ledger_id = 0")).trees.getMaxDepth() == 30
    assert fit_forest(train_df, max_depth=1).trees.totalNumNodes == 300


def test_train_and_test_metrics_match_model_predictions(
    spark, odd_book, dataset, model
):
    scored = collect_as_dicts(model.predict(dataset))
    expected = []
    for split in "train", "test":
        residuals = np.array(
            [
                float(row[LABEL]) - row["prediction"]
                for row in scored
                if row["split"] == split
            ]
        )
        metrics = {
            "mae": round(float(abs(residuals).mean()), 2),
            "rmse": round(float((residuals**2).mean() ** 0.5), 2),
        }
        expected.append({"split": split, "months": len(residuals), **metrics})
    assert_same_rows(forecasting.fit_forest(spark, odd_book.path), expected)
    labels = [float(row[LABEL]) for row in scored if row["split"] == "train"]
    assert expected[0]["rmse"] < 0.7 * statistics.pstdev(labels)


def test_high_spend_ledgers_do_not_inflate_other_forecasts(spark):
    spend = F.expr("CASE WHEN id < 10 THEN 1e7 ELSE 100 + id END")
    months_df = make_synthetic_months(
        spark, dict.fromkeys([*FEATURES[1:], LABEL], spend)
    )
    predictions_df = fit_forest(months_df).predict(months_df.where("id >= 10"))
    assert predictions_df.where(
        f"abs(prediction - {LABEL}) > 0.1 * {LABEL} + 100"
    ).isEmpty()


def test_forest_distinguishes_december_from_november(spark):
    seasonal_columns = {
        "month": F.expr("id % 12 + 1"),
        LABEL: F.expr("if(id % 12 = 11, 900, 100)"),
    }
    months_df = make_synthetic_months(spark, seasonal_columns)
    assert (
        fit_forest(months_df)
        .predict(months_df)
        .where(f"abs(prediction - {LABEL}) > 0.01")
        .isEmpty()
    )


def test_loading_model_preserves_predictions_and_does_not_modify_files(
    spark, tmp_path, dataset, model
):
    ModelStore(Folder(spark, tmp_path)).save(model)
    saved_mtimes = get_file_mtimes(tmp_path)
    loaded = ModelStore(Folder(spark, tmp_path)).load_or_train(dataset.limit(0))
    assert (loaded.state, loaded.train_rows) == ("loaded", model.train_rows)
    assert_same_rows(loaded.predict(dataset), model.predict(dataset), tolerance=0)
    assert get_file_mtimes(tmp_path) == saved_mtimes
    with pytest.raises(ValueError, match="retrain"):
        ModelStore(Folder(spark, tmp_path)).load(FEATURES[::-1])


def test_interrupted_save_falls_back_to_previous_model(spark, tmp_path, dataset, model):
    store = ModelStore(Folder(spark, tmp_path))
    new_model = fit_forest(dataset.limit(1))
    store.save(model)
    store.save(new_model)
    (tmp_path / "forest" / "v2" / "facts" / "_SUCCESS").unlink()
    assert store.load().train_rows == model.train_rows
    store.save(new_model)
    assert store.load().train_rows == 1
    assert set(new_model.importances().values()) == {0}


def test_trains_only_when_model_is_missing_or_retrain_is_forced(spark, odd_book):
    runs = sorted(forecasting.load_or_train(spark, odd_book.path).collect())
    assert [run.model_state for run in runs] == [
        "trained",
        "loaded",
        "trained",
        "loaded",
    ]
    train_rows = sum(
        row["split"] == "train" for row in get_expected_training_data(odd_book)
    )
    assert (
        runs[0].model_train_rows
        == runs[1].model_train_rows
        < runs[2].model_train_rows
        == train_rows
    )
    assert runs[2][2:] == runs[3][2:]
    assert all(run.mae <= run.rmse for run in runs)


def test_importances_are_ranked_by_magnitude_and_forest_importances_sum_to_one(
    spark, odd_book
):
    importance_df = forecasting.feature_importance(spark, odd_book.path)
    for model_name in ("Linear Regression", "Random Forest"):
        weights = column(
            importance_df.where(F.col("model") == model_name),
            "weight",
            by="weight_rank",
        )
        assert len(weights) == 9 and weights == sorted(weights, key=abs, reverse=True)
    assert min(weights) >= 0 and sum(weights) == pytest.approx(1, abs=0.001)
    coefficients = {
        row.term: round(row.coefficient, 2)
        for row in forecasting.fit_linear(spark, odd_book.path).collect()
    }
    linear_weights = {
        row.feature: row.weight
        for row in importance_df.where("model = 'Linear Regression'").collect()
    }
    assert linear_weights == {feature: coefficients[feature] for feature in FEATURES}


def test_per_ledger_forecast_is_within_label_range_and_independent_of_other_ledgers(
    spark, odd_book
):
    forecasts = collect_as_dicts(
        forecasting.per_ledger_forest_forecast(spark, odd_book.path)
    )
    train = [
        row for row in get_expected_training_data(odd_book) if row["split"] == "train"
    ]
    assert sorted(row["ledger_id"] for row in forecasts) == sorted(
        {row["ledger_id"] for row in train}
    )
    for row in forecasts:
        labels = [
            month[LABEL] for month in train if month["ledger_id"] == row["ledger_id"]
        ]
        assert row["train_rows"] == len(labels)
        assert (
            min(labels)
            == row["min_label"]
            <= row["predicted"]
            <= row["max_label"]
            == max(labels)
        )
        assert row["high"] - row["low"] == pytest.approx(2 * row["mae"])
        history = histories(odd_book)[row["ledger_id"]]
        assert row["forecast_month"] == history[-1]["following_month"]
        x = np.array(
            [[month[name] for name in FEATURES] for month in history[1:]], float
        )
        predicted = small_fits.bagged_trees(
            x[: len(labels)], np.array(labels), x[len(labels) :], 100, 42
        )
        actual = [month["total_spend"] for month in history[len(labels) + 2 :]]
        assert row["mae"] == pytest.approx(
            abs(predicted[:-1] - actual).mean(), abs=0.01
        )
    single_ledger_df = per_ledger.forest_forecasts(
        inputs.load_monthly_history(spark, odd_book.path).where("ledger_id = 1")
    )
    assert collect_as_dicts(single_ledger_df) == [
        row for row in forecasts if row["ledger_id"] == 1
    ]


def predict_with_reference_tree(x, y, query):
    """Predict ``query`` with a fully grown, single-feature regression tree."""
    values = np.unique(x)
    if len(values) == 1:
        return y.mean()
    thresholds = (values[:-1] + values[1:]) / 2
    threshold = min(
        thresholds,
        key=lambda t: sum(y[mask].var() * mask.sum() for mask in (x <= t, x > t)),
    )
    mask = (x <= threshold) == (query <= threshold)
    return predict_with_reference_tree(x[mask], y[mask], query)


@pytest.mark.parametrize("step_elements", [50, 2_000_000])
def test_vectorized_trees_match_reference_implementation(monkeypatch, step_elements):
    monkeypatch.setattr(small_fits, "_STEP_ELEMENTS", step_elements)
    rng = np.random.default_rng(4)
    x = rng.integers(0, 9, 14).astype(float)
    y = rng.normal(size=14)
    queries = rng.uniform(-1, 10, 5)
    samples = np.random.default_rng(42).multinomial(14, np.full(14, 1 / 14), size=20)
    expected = [
        np.mean(
            [predict_with_reference_tree(x.repeat(s), y.repeat(s), q) for s in samples]
        )
        for q in queries
    ]
    with_constant = [
        np.column_stack([np.ones(len(values)), values]) for values in (x, queries)
    ]
    actual = small_fits.bagged_trees(
        with_constant[0], y, with_constant[1], trees=20, seed=42
    )
    assert actual == pytest.approx(expected)


def test_bagged_trees_learn_the_informative_feature():
    x = np.random.default_rng(6).uniform(size=(80, 9))
    y = 100 * x[:, 4]
    errors = (
        small_fits.bagged_trees(x[:60], y[:60], x[60:], trees=100, seed=42) - y[60:]
    )
    assert np.abs(errors).mean() < 3
