"""Exploratory analysis of the clean ledger: filters, totals and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.numeric import cast_sums_to_double
from spendlens.operators import profiling, selection, summaries
from spendlens.plans.inputs import clean_ledger
from spendlens.sources.storage import resolve_output_folder
from spendlens.vocabulary import LISTING_COLUMNS


def filter_category(
    spark: SparkSession, data_dir: str, category: str = "Food"
) -> DataFrame:
    """Return all transactions in the given category."""
    return selection.filter_category(_load_listing(spark, data_dir), category)


def filter_amount(
    spark: SparkSession, data_dir: str, above: float = selection.HIGH_AMOUNT_THRESHOLD
) -> DataFrame:
    """Return all transactions with an amount strictly greater than ``above``."""
    return selection.filter_amount(_load_listing(spark, data_dir), above)


def flag_large(
    spark: SparkSession, data_dir: str, above: float = selection.LARGE_AMOUNT_THRESHOLD
) -> DataFrame:
    """Add an ``is_large`` flag to each transaction."""
    return selection.flag_large(_load_listing(spark, data_dir), above)


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total spend, average spend and transaction count per ledger and category."""
    return cast_sums_to_double(summaries.category_totals(clean_ledger(spark, data_dir)))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each ledger's amounts."""
    return profiling.describe_amounts(clean_ledger(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of amounts per category across all ledgers."""
    return profiling.approximate_quantiles(clean_ledger(spark, data_dir), ["category"])


def explore_ledgers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the filtered transactions, totals and statistics, and return summary metrics per ledger."""
    output = resolve_output_folder(spark, output_dir, "explore_ledgers")
    transactions = output.write("flag_large", flag_large(spark, data_dir)).drop(
        "is_large"
    )
    output.write_all(
        {
            "filter_category": selection.filter_category(transactions, "Food"),
            "filter_amount": selection.filter_amount(transactions),
            "category_totals": cast_sums_to_double(
                summaries.category_totals(transactions)
            ),
            "describe_numeric": profiling.describe_amounts(transactions),
        }
    )
    top_columns = [
        F.col(name).alias(f"top_{name}") for name in ("txn_id", "description", "amount")
    ]
    most_expensive = selection.top_transactions(transactions, 1).select(
        "ledger_id", *top_columns
    )
    return cast_sums_to_double(
        summaries.build_overview(transactions).join(most_expensive, "ledger_id")
    )


def _load_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ledger(spark, data_dir).select(*LISTING_COLUMNS)
