"""Build the labelled forecasting dataset and compute correlations between its features."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.numeric import round_half_even
from spendlens.operators.monthly import chronological_window
from spendlens.sources.storage import create_small_dataframe
from spendlens.vocabulary import PER_LEDGER, ALL_LEDGERS, Keys

# Monthly history columns used as model features, in order.
FEATURES = (
    "month",
    "avg_transaction",
    "num_transactions",
    "avoidable_spend",
    "necessary_spend",
    "weekend_spend",
    "lag_avg_transaction",
    "lag_num_transactions",
    "rolling_3m_spend",
)

# Includes the two totals, which are normally excluded because they are nearly collinear with other features.
ALL_FEATURES = (*FEATURES, "total_spend", "lag_total_spend")

LABEL = "next_month_spend"
TEST_FRACTION = 0.2
COLLINEARITY_THRESHOLD = 0.85


def with_label(history: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Label each month with the next observed month's total, and drop the first and last month.

    ``label_month`` is that next month and ``target_is_outlier`` its outlier flag.
    """
    window = chronological_window(keys)
    source_columns = {
        LABEL: "total_spend",
        "label_month": "year_month",
        "target_is_outlier": "is_outlier_month",
    }
    lead_columns = {
        name: F.lead(source).over(window) for name, source in source_columns.items()
    }
    return history.withColumns(lead_columns).dropna(subset=[LABEL, "lag_total_spend"])


def with_train_test_split(
    labelled_df: DataFrame,
    keys: Keys = PER_LEDGER,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Add ``split``: test for the latest ``test_fraction`` of each ledger's months (rounded up), else train.

    Splitting chronologically prevents future months from leaking into the training set.
    """
    month_count = F.count("*").over(Window.partitionBy(*keys))
    train_month_count = month_count - holdout_month_count(month_count, test_fraction)
    is_train = F.row_number().over(chronological_window(keys)) <= train_month_count
    return labelled_df.withColumn("split", F.when(is_train, "train").otherwise("test"))


def holdout_month_count(
    month_count: Column, test_fraction: float = TEST_FRACTION
) -> Column:
    """Return the number of labelled months to hold out. Uses decimals so that 0.2 of 15 is exactly 3."""
    return F.ceil(month_count * Decimal(str(test_fraction))).cast("bigint")


def forecast_dataset(history: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Add labels and a train/test split to a monthly history."""
    return with_train_test_split(with_label(history, keys), keys)


def train_rows(dataset: DataFrame) -> DataFrame:
    """Return the training split."""
    return dataset.filter("split = 'train'")


def filter_test_rows(dataset: DataFrame) -> DataFrame:
    """Return the test split."""
    return dataset.filter("split = 'test'")


def explode_column_pairs(
    df: DataFrame, columns: Sequence[str], keys: Keys
) -> DataFrame:
    """Explode each row into one row per pair of ``columns``, with values ``x``, ``y`` and indices ``a <= b``.

    This allows one small aggregation grouped by pair instead of a very wide one with an expression per pair.
    """
    values = F.array(*columns).cast("array<double>")
    return (
        df.select(*keys, values.alias("values"))
        .select("*", F.posexplode("values").alias("a", "x"))
        .select(*keys, "a", "x", F.posexplode("values").alias("b", "y"))
        .filter("a <= b")
    )


def correlation_matrix(
    dataset: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the rounded Pearson correlation of every ordered feature pair; null if either is constant."""
    pairs = [
        (feature_a, feature_b, min(a, b), max(a, b))
        for a, feature_a in enumerate(features)
        for b, feature_b in enumerate(features)
    ]
    pairs_df = create_small_dataframe(
        dataset.sparkSession, pairs, "feature_a string, feature_b string, a int, b int"
    )
    return pairs_df.join(
        _compute_correlations(dataset, features, ALL_LEDGERS), ["a", "b"], "left"
    ).drop("a", "b")


def find_collinear_pairs(
    dataset: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Keys = PER_LEDGER,
    threshold: float = COLLINEARITY_THRESHOLD,
) -> DataFrame:
    """Return the unique feature pairs whose absolute rounded correlation exceeds ``threshold``."""
    is_collinear = (F.col("a") < F.col("b")) & (F.abs("correlation") > threshold)
    feature_names = F.lit(list(features))
    return (
        _compute_correlations(dataset, features, keys)
        .filter(is_collinear)
        .select(
            *keys,
            *[F.get(feature_names, side).alias(f"feature_{side}") for side in "ab"],
            "correlation",
        )
    )


def _compute_correlations(
    dataset: DataFrame, features: Sequence[str], keys: Keys
) -> DataFrame:
    # A constant column's variance can be floating-point noise instead of 0, and ``corr`` raises if it is 0.
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    correlation = F.when(
        _is_non_constant("x") & _is_non_constant("y"), round_half_even(pearson)
    )
    pairs_df = explode_column_pairs(dataset, features, keys)
    return pairs_df.groupBy(*keys, "a", "b").agg(correlation.alias("correlation"))


def _is_non_constant(column: str) -> Column:
    return F.min(column) < F.max(column)
