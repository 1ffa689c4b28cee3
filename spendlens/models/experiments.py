"""Feature selection and backtesting for the linear model. Each fits all models in one pass and scores in another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.models.evaluation import error_metrics, flag_best
from spendlens.models.linear import co_moments, grouped_co_moments
from spendlens.operators.features import (
    ALL_FEATURES,
    COLLINEARITY_THRESHOLD,
    FEATURES,
    LABEL,
    find_collinear_pairs,
    filter_test_rows,
    train_rows,
)
from spendlens.sources.storage import create_small_dataframe
from spendlens.vocabulary import ALL_LEDGERS

# All features including the two totals, the nine defaults, and the defaults without the transaction count.
DEFAULT_FEATURE_SETS = (
    ALL_FEATURES,
    FEATURES,
    tuple(feature for feature in FEATURES if feature != "num_transactions"),
)


def evaluate_feature_sets(
    dataset: DataFrame, feature_sets: Sequence[Sequence[str]] = DEFAULT_FEATURE_SETS
) -> DataFrame:
    """Fit one model per feature set and return its test error metrics.

    Trials are numbered from 1. ``is_best`` flags the lowest MAE, with ties going to the earliest trial.
    """
    distinct_features = list(
        dict.fromkeys(feature for features in feature_sets for feature in features)
    )
    moments = co_moments(train_rows(dataset), distinct_features)
    trials = [
        F.struct(
            F.lit(trial_no).alias("trial_no"),
            F.lit(len(features)).alias("feature_count"),
            F.lit(moments.rows).cast("bigint").alias("train_rows"),
            moments.fit(features).prediction().alias("prediction"),
        )
        for trial_no, features in enumerate(feature_sets, start=1)
    ]
    metrics = (
        filter_test_rows(dataset)
        .select(LABEL, F.inline(F.array(*trials)))
        .groupBy("trial_no", "feature_count", "train_rows")
        .agg(*error_metrics())
    )
    return flag_best(metrics, "trial_no")


def prune_collinear_features(
    dataset: DataFrame,
    features: Sequence[str] = ALL_FEATURES,
    threshold: float = COLLINEARITY_THRESHOLD,
) -> DataFrame:
    """Repeatedly drop the later feature of the most correlated pair until no pair exceeds ``threshold``.

    Returns one row per removal with the test MAE of the remaining features; ``round_no`` 0 is the full set.
    Pairwise correlations do not depend on the other features, so they are computed only once.
    """
    pairs = find_collinear_pairs(dataset, features, ALL_LEDGERS, threshold).collect()
    pairs.sort(
        key=lambda pair: (abs(pair.correlation), features.index(pair.feature_b)),
        reverse=True,
    )
    feature_sets = [list(features)]
    removals = [(0, None, None)]
    for feature_a, feature_b, correlation in pairs:
        if {feature_a, feature_b} <= set(feature_sets[-1]):
            feature_sets.append(
                [feature for feature in feature_sets[-1] if feature != feature_b]
            )
            removals.append((len(removals), feature_b, abs(correlation)))
    rounds = create_small_dataframe(
        dataset.sparkSession,
        removals,
        "round_no int, removed_feature string, abs_correlation double",
    )
    metrics = evaluate_feature_sets(dataset, feature_sets).select(
        (F.col("trial_no") - 1).alias("round_no"), "feature_count", "mae"
    )
    return rounds.join(metrics, "round_no")


def walk_forward(labelled: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Run a walk-forward backtest, scoring each month with a model trained on the labels available by then.

    ``naive_mae`` is the error of a naive baseline that predicts the current month's total. Rows are not
    duplicated per training window: co-moments are aggregated by label month and accumulated in date order,
    so the number of models is bounded by the number of months.
    """
    monthly_moments = grouped_co_moments(labelled, features, ["label_month"])
    test_months = {
        tuple(row) for row in labelled.select("year_month").distinct().collect()
    }
    cumulative, model_rows = None, []
    for month in sorted(test_months | monthly_moments.keys()):
        if month in monthly_moments:
            cumulative = (
                monthly_moments[month]
                if cumulative is None
                else cumulative + monthly_moments[month]
            )
        if cumulative is not None and month in test_months:
            model = cumulative.fit(features)
            model_rows.append(
                (*month, cumulative.rows, model.intercept, list(model.weights.values()))
            )
    monthly_models = create_small_dataframe(
        labelled.sparkSession,
        model_rows,
        "year_month date, train_rows bigint, intercept double, weights array<double>",
    )
    terms = [
        F.col(feature) * F.col("weights")[index]
        for index, feature in enumerate(features)
    ]
    naive_mae = F.avg(F.abs(F.col(LABEL) - F.col("total_spend")).cast("double"))
    return (
        labelled.join(monthly_models, "year_month")
        .withColumn("prediction", sum(terms, F.col("intercept")))
        .groupBy("year_month", "train_rows")
        .agg(*error_metrics(rounded=False), naive_mae.alias("naive_mae"))
    )
