"""Holdout evaluation and next-month forecasting for the linear and random forest models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from spendlens.functions.numeric import round_half_even, sum_or_zero
from spendlens.models.forest import fit_forest
from spendlens.models.linear import fit_linear
from spendlens.operators.features import LABEL
from spendlens.operators.monthly import get_latest_month
from spendlens.sources.storage import create_small_dataframe


class Forecaster(Protocol):
    """Common interface of the linear and random forest models."""

    name: str
    train_rows: int

    def predict(self, df: DataFrame) -> DataFrame: ...

    def importances(self) -> dict[str, float]: ...


def fit_linear_and_forest(
    train: DataFrame, max_depth: int | None = None
) -> list[Forecaster]:
    """Fit a linear model and a random forest on the same training data."""
    return [fit_linear(train), fit_forest(train, max_depth=max_depth)]


def residual() -> Column:
    """Return actual minus predicted, unrounded. Positive means the forecast was too low."""
    return F.col(LABEL) - F.col("prediction")


def error_metrics(over: WindowSpec | None = None, rounded: bool = True) -> list[Column]:
    """Return the ``test_rows``, ``mae`` and ``rmse`` aggregates, as window expressions if ``over`` is given."""
    error = residual()
    aggregates = [F.count("*"), F.avg(F.abs(error)), F.avg(error * error)]
    row_count, mae, mse = (
        aggregates if over is None else [agg.over(over) for agg in aggregates]
    )
    metrics = {"mae": mae, "rmse": F.sqrt(mse)}
    return [
        row_count.alias("test_rows"),
        *[
            (round_half_even(value) if rounded else value).alias(name)
            for name, value in metrics.items()
        ],
    ]


def collect_error_metrics(scored: DataFrame) -> dict[str, float]:
    """Compute ``error_metrics`` over all scored rows and collect them as a dict."""
    return scored.agg(*error_metrics()).first().asDict()


def outcome_columns() -> list[Column]:
    """Return the ``actual`` column, plus ``predicted`` and ``error`` rounded to 2 decimals."""
    return [
        F.col(LABEL).cast("double").alias("actual"),
        round_half_even(F.col("prediction")).alias("predicted"),
        round_half_even(residual()).alias("error"),
    ]


def score_models(models: Sequence[Forecaster], df: DataFrame) -> DataFrame:
    """Score ``df`` with each model and union the results, adding ``model``, ``train_rows`` and ``prediction``."""
    scored = [
        model.predict(df).withColumns(
            {
                "model": F.lit(model.name),
                "train_rows": F.lit(model.train_rows).cast("bigint"),
            }
        )
        for model in models
    ]
    return reduce(DataFrame.unionByName, scored)


def compare(models: Sequence[Forecaster], scored: DataFrame) -> DataFrame:
    """Compute per-model errors from ``score_models`` output and flag ``is_best``; ties go to the first listed."""
    metrics = scored.groupBy("model", "train_rows").agg(*error_metrics())
    model_order = F.array_position(
        F.lit([model.name for model in models]), F.col("model")
    )
    return flag_best(metrics, model_order)


def flag_best(metrics: DataFrame, tiebreaker: Column | str) -> DataFrame:
    """Flag the single row with the lowest rounded ``mae``. The window is unpartitioned, so keep the input small."""
    return metrics.withColumn(
        "is_best", F.row_number().over(Window.orderBy("mae", tiebreaker)) == 1
    )


def feature_importance(spark: SparkSession, models: Sequence[Forecaster]) -> DataFrame:
    """Rank each model's features by absolute weight, breaking ties by feature order."""
    rows = []
    for model in models:
        ranked = sorted(model.importances().items(), key=lambda item: -abs(item[1]))
        rows += [(model.name, *item, rank) for rank, item in enumerate(ranked, start=1)]
    return create_small_dataframe(
        spark, rows, "model string, feature string, weight double, weight_rank bigint"
    )


def errors_by_outlier_month(models: Sequence[Forecaster], test: DataFrame) -> DataFrame:
    """Compute each model's error metrics, grouped by whether the target month is an outlier."""
    test_rows, *metrics = error_metrics()
    return (
        score_models(models, test)
        .groupBy("model", "target_is_outlier")
        .agg(
            test_rows,
            (F.sum(LABEL).cast("double") / F.count("*")).alias("mean_actual"),
            round_half_even(F.avg(residual())).alias("mean_error"),
            *metrics,
        )
    )


def predict_next_month(model: Forecaster, history: DataFrame) -> DataFrame:
    """Forecast from each ledger's latest month, adding ``base_month``, ``forecast_month`` and ``predicted``.

    A ledger with only one month has no lag features, so its prediction is null.
    """
    return model.predict(get_latest_month(history)).withColumns(
        {
            "base_month": F.col("year_month"),
            "forecast_month": F.add_months("year_month", 1),
            "predicted": round_half_even(F.col("prediction")),
        }
    )


def errors_by_ledger(scored: DataFrame) -> DataFrame:
    """Compute unrounded ``error_metrics`` per ledger."""
    return scored.groupBy("ledger_id").agg(*error_metrics(rounded=False))


def pool_error_metrics(ledger_metrics: DataFrame) -> dict[str, float]:
    """Roll up ``errors_by_ledger`` output into the result of ``collect_error_metrics``, without rescoring."""
    row_count = F.col("test_rows")
    return (
        ledger_metrics.agg(
            sum_or_zero(row_count).alias("test_rows"),
            round_half_even(F.sum(row_count * F.col("mae")) / F.sum(row_count)).alias(
                "mae"
            ),
            round_half_even(
                F.sqrt(F.sum(row_count * F.col("rmse") ** 2) / F.sum(row_count))
            ).alias("rmse"),
        )
        .first()
        .asDict()
    )


def forecast_with_range(
    model: Forecaster,
    history: DataFrame,
    ledger_metrics: DataFrame,
    pooled_mae: float | None,
) -> DataFrame:
    """Forecast next month for each ledger, with a range of plus or minus its MAE from ``errors_by_ledger``.

    Ledgers with no test rows fall back to ``pooled_mae``, the MAE across all ledgers.
    """
    forecasts = (
        predict_next_month(model, history)
        .join(ledger_metrics, "ledger_id", "left")
        .select(
            "ledger_id",
            "base_month",
            "forecast_month",
            F.coalesce("test_rows", F.lit(0)).alias("test_rows"),
            "predicted",
            F.coalesce(round_half_even(F.col("mae")), F.lit(pooled_mae)).alias("mae"),
        )
    )
    return with_forecast_range(forecasts)


def with_forecast_range(forecasts: DataFrame) -> DataFrame:
    """Add ``low`` and ``high`` as ``predicted`` minus and plus ``mae``. This is not a confidence interval."""
    predicted, mae = F.col("predicted"), F.col("mae")
    return forecasts.withColumns(
        {
            "low": round_half_even(predicted - mae),
            "high": round_half_even(predicted + mae),
        }
    )
