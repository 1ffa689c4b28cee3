"""Jobs that compute monthly aggregates, histories and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.numeric import cast_sums_to_double
from spendlens.operators import monthly
from spendlens.plans.inputs import (
    load_filled_ledger,
    load_monthly_history,
    load_monthly_features,
)
from spendlens.sources.storage import materialize, resolve_output_folder
from spendlens.vocabulary import ALL_LEDGERS


def monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ledger to one row per observed calendar month."""
    return cast_sums_to_double(load_monthly_features(spark, data_dir))


def partial_month_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ledger's latest month looks partial, as from a truncated export."""
    return monthly.partial_month_check(load_monthly_features(spark, data_dir))


def drop_partial_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger's monthly features, excluding the latest month if it is partial."""
    return cast_sums_to_double(_load_complete_months(spark, data_dir))


def outlier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each ledger's high-spend outlier months using mean-based and median-based thresholds."""
    return cast_sums_to_double(
        monthly.with_outlier_flags(_load_complete_months(spark, data_dir))
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous month's total, average and count to each complete month."""
    return cast_sums_to_double(
        monthly.with_lags(_load_complete_months(spark, data_dir))
    )


def rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a three-month rolling mean of spend to each ledger's complete months."""
    return cast_sums_to_double(
        monthly.with_rolling_spend(_load_complete_months(spark, data_dir))
    )


def build_monthly_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each ledger's monthly history and the latest months that were dropped as partial."""
    output = resolve_output_folder(spark, output_dir, "build_monthly_table")
    monthly_df = materialize(load_monthly_features(spark, data_dir))
    written_tables = output.write_all(
        {
            "monthly_table": cast_sums_to_double(
                monthly.build_monthly_history(monthly_df)
            ),
            "dropped_months": monthly.partial_month_check(monthly_df).filter(
                "is_partial"
            ),
        }
    )
    output.report(
        "incomplete_months",
        {"dropped_months": written_tables["dropped_months"].count()},
    )
    return written_tables["monthly_table"]


def overall_monthly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single monthly history aggregated across all ledgers."""
    monthly_df = monthly.monthly_features(
        load_filled_ledger(spark, data_dir), ALL_LEDGERS
    )
    return cast_sums_to_double(monthly.build_monthly_history(monthly_df, ALL_LEDGERS))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger's highest- and lowest-spend months, recent trend and typical monthly spend."""
    return cast_sums_to_double(
        monthly.monthly_trends(load_monthly_history(spark, data_dir))
    )


def monthly_inefficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each ledger's inefficiency score month over month to show whether spending habits improve."""
    return cast_sums_to_double(
        monthly.monthly_inefficiency(load_monthly_history(spark, data_dir))
    )


def explain_outlier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlier month's largest transaction and the category with the largest increase."""
    return cast_sums_to_double(
        monthly.explain_outlier_months(load_filled_ledger(spark, data_dir))
    )


def _load_complete_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.drop_partial_month(load_monthly_features(spark, data_dir))
