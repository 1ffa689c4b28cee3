"""Jobs that build the training data and train, evaluate and compare the forecast models.

``max_depth`` limits the random forest's tree depth; see ``models.forest`` for the defaults.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.numeric import cast_sums_to_double
from spendlens.models import evaluation, experiments, forest, linear, per_ledger
from spendlens.operators import features
from spendlens.operators.features import FEATURES, LABEL, filter_test_rows, train_rows
from spendlens.plans.inputs import load_monthly_history
from spendlens.sources.storage import (
    Folder,
    materialize,
    resolve_output_folder,
    create_small_dataframe,
)
from spendlens.vocabulary import LEDGER_MONTH


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine features per ledger and month, with the next month's spend as the label."""
    return cast_sums_to_double(
        _load_forecast_dataset(spark, data_dir).select(*LEDGER_MONTH, *FEATURES, LABEL)
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month range and month count of each ledger's train and test splits."""
    return (
        _load_forecast_dataset(spark, data_dir)
        .groupBy("ledger_id", "split")
        .agg(
            F.min("year_month").alias("first_month"),
            F.max("year_month").alias("last_month"),
            F.count("*").alias("months"),
        )
    )


def build_forecast_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled feature table, partitioned by the chronological train/test split."""
    dataset = _load_forecast_dataset(spark, data_dir).select(
        *LEDGER_MONTH, *FEATURES, LABEL, "split"
    )
    output = resolve_output_folder(spark, output_dir, "build_forecast_dataset")
    return output.write(
        "forecast_dataset", cast_sums_to_double(dataset), partition_by=["split"]
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the forecast features across all ledgers."""
    return features.correlation_matrix(_load_forecast_dataset(spark, data_dir))


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highly correlated pairs of forecast features for each ledger."""
    return features.find_collinear_pairs(_load_forecast_dataset(spark, data_dir))


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear model on all ledgers and return its coefficients and intercept."""
    model = linear.fit_linear(train_rows(_load_forecast_dataset(spark, data_dir)))
    coefficients = {**model.weights, "intercept": model.intercept}
    rows = [
        (term, coefficient, model.train_rows)
        for term, coefficient in coefficients.items()
    ]
    return create_small_dataframe(
        spark, rows, "term string, coefficient double, train_rows bigint"
    )


def fit_forest(
    spark: SparkSession, data_dir: str, max_depth: int | None = None
) -> DataFrame:
    """Fit one random forest on all ledgers and return its train and test errors to check for overfitting."""
    dataset = materialize(_load_forecast_dataset(spark, data_dir))
    predictions = forest.fit_forest(train_rows(dataset), max_depth=max_depth).predict(
        dataset
    )
    metrics = predictions.groupBy("split").agg(*evaluation.error_metrics())
    return metrics.withColumnRenamed("test_rows", "months")


def evaluate_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the linear model on the test set, reporting errors per row, per ledger and overall."""
    dataset = materialize(_load_forecast_dataset(spark, data_dir))
    predictions = linear.fit_linear(train_rows(dataset)).predict(
        filter_test_rows(dataset)
    )
    resolve_output_folder(spark, output_dir, "evaluate_model").report(
        "errors", evaluation.collect_error_metrics(predictions)
    )
    per_ledger_errors = evaluation.error_metrics(over=Window.partitionBy("ledger_id"))
    return (
        predictions.select(
            *LEDGER_MONTH, *evaluation.outcome_columns(), *per_ledger_errors
        )
        .withColumnsRenamed({"mae": "ledger_mae", "rmse": "ledger_rmse"})
        .drop("test_rows")
    )


def feature_importance(
    spark: SparkSession, data_dir: str, max_depth: int | None = None
) -> DataFrame:
    """Compute feature importances for the linear and random forest models."""
    train_df = materialize(train_rows(_load_forecast_dataset(spark, data_dir)))
    return evaluation.feature_importance(
        spark, evaluation.fit_linear_and_forest(train_df, max_depth)
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int | None = None,
) -> DataFrame:
    """Train both models and flag the best; write correlations, predictions and feature importances."""
    dataset = materialize(_load_forecast_dataset(spark, data_dir))
    models = evaluation.fit_linear_and_forest(train_rows(dataset), max_depth)
    predictions = materialize(
        evaluation.score_models(models, filter_test_rows(dataset))
    )
    resolve_output_folder(spark, output_dir, "compare_models").write_all(
        {
            "feature_correlation": features.correlation_matrix(dataset),
            "predictions": predictions.select(
                "model", *LEDGER_MONTH, *evaluation.outcome_columns()
            ),
            "feature_importance": evaluation.feature_importance(spark, models),
        }
    )
    return evaluation.compare(models, predictions)


def forecast_error_by_outlier_month(
    spark: SparkSession, data_dir: str, max_depth: int | None = None
) -> DataFrame:
    """Compare both models' errors on outlier and non-outlier target months."""
    dataset = materialize(_load_forecast_dataset(spark, data_dir))
    models = evaluation.fit_linear_and_forest(train_rows(dataset), max_depth)
    return evaluation.errors_by_outlier_month(models, filter_test_rows(dataset))


def retrain_forecaster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    max_depth: int | None = None,
) -> DataFrame:
    """Train and save the random forest, even if a saved model exists, and return its test predictions."""
    output = resolve_output_folder(spark, output_dir, "retrain_forecaster")
    dataset = materialize(_load_forecast_dataset(spark, data_dir))
    model_store = forest.ModelStore(
        Folder(spark, model_dir) if model_dir else output / "model"
    )
    model = model_store.load_or_train(
        train_rows(dataset), retrain=True, max_depth=max_depth
    )
    predictions = model.predict(filter_test_rows(dataset))
    output.report("errors", evaluation.collect_error_metrics(predictions))
    return predictions.select(*LEDGER_MONTH, *evaluation.outcome_columns())


def load_or_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_at: datetime = datetime(2026, 1, 1),
    max_depth: int | None = None,
) -> DataFrame:
    """Measure the effect of model staleness on forecast error over four runs sharing one model folder.

    Run 1 uses the rows loaded before ``first_run_at``; the others use all rows. Only run 3 forces
    retraining, so run 2 evaluates the stale model on current data and run 4 the reloaded new model.
    """
    model_folder = resolve_output_folder(spark, output_dir, "load_or_train") / "model"
    initial_df = materialize(
        _load_forecast_dataset(spark, data_dir, before=first_run_at)
    )
    current_df = materialize(_load_forecast_dataset(spark, data_dir))
    runs = [
        (initial_df, False),
        (current_df, False),
        (current_df, True),
        (current_df, False),
    ]
    results = []
    for run_no, (dataset, retrain) in enumerate(runs, start=1):
        model = forest.ModelStore(model_folder).load_or_train(
            train_rows(dataset), retrain, max_depth=max_depth
        )
        metrics = evaluation.collect_error_metrics(
            model.predict(filter_test_rows(dataset))
        )
        results.append((run_no, model.state, model.train_rows, *metrics.values()))
    return create_small_dataframe(
        spark,
        results,
        "run_no int, model_state string, model_train_rows bigint, "
        "test_rows bigint, mae double, rmse double",
    )


def feature_set_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear models trained on sets of eleven, nine and eight features."""
    return experiments.evaluate_feature_sets(
        materialize(_load_forecast_dataset(spark, data_dir))
    )


def prune_collinear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop highly correlated features one at a time and report the effect of each removal."""
    return experiments.prune_collinear_features(
        materialize(_load_forecast_dataset(spark, data_dir))
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining on point-in-time data against a naive last-value baseline."""
    return experiments.walk_forward(
        materialize(_load_forecast_dataset(spark, data_dir))
    )


def per_ledger_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear model per ledger and forecast the next month's spend."""
    return per_ledger.linear_forecasts(load_monthly_history(spark, data_dir))


def per_ledger_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one random forest per ledger and forecast the next month's spend with lower and upper bounds."""
    return per_ledger.forest_forecasts(load_monthly_history(spark, data_dir))


def _load_forecast_dataset(
    spark: SparkSession, data_dir: str, before: datetime | None = None
) -> DataFrame:
    return features.forecast_dataset(load_monthly_history(spark, data_dir, before))
