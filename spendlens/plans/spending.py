"""Jobs that summarise household spending and identify potential savings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.numeric import cast_sums_to_double
from spendlens.operators import refunds, selection, summaries
from spendlens.plans.inputs import clean_ledger, load_filled_ledger
from spendlens.sources.storage import create_small_dataframe
from spendlens.vocabulary import LISTING_COLUMNS, TYPED_LISTING_COLUMNS, ALL_LEDGERS


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger's spend and share of total by category and spend type, ranked by spend."""
    return cast_sums_to_double(
        summaries.category_summary(load_filled_ledger(spark, data_dir))
    )


def overall_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and ledger count by category, aggregated across all ledgers."""
    return cast_sums_to_double(
        summaries.overall_category_summary(load_filled_ledger(spark, data_dir))
    )


def spend_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ledger's spending into necessary, avoidable and other, ranked by spend."""
    return cast_sums_to_double(
        summaries.spend_type_summary(load_filled_ledger(spark, data_dir))
    )


def weekend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ledger's weekend and weekday spending by spend type."""
    return cast_sums_to_double(
        summaries.weekend_summary(load_filled_ledger(spark, data_dir))
    )


def inefficiency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rate each ledger by the share of its spending that is avoidable."""
    return cast_sums_to_double(
        summaries.inefficiency_score(load_filled_ledger(spark, data_dir))
    )


def overall_inefficiency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ledgers combined. Raise ``ValueError`` if total spend is 0 or less, as the share is meaningless."""
    scores = cast_sums_to_double(
        summaries.inefficiency_score(load_filled_ledger(spark, data_dir), ALL_LEDGERS)
    )
    score = scores.first()
    if score.total_spend <= 0:
        raise ValueError(
            f"the total must be positive to be scored, but is {score.total_spend:.2f}"
        )
    return create_small_dataframe(spark, [score], scores.schema)


def spend_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored spend types that are misspelt or conflict with the category's default."""
    return cast_sums_to_double(
        summaries.spend_type_conflicts(clean_ledger(spark, data_dir))
    )


def top_transactions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """List each ledger's ``n`` largest transactions."""
    return selection.top_transactions(_load_typed_listing(spark, data_dir), n)


def avoidable_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all of each ledger's avoidable transactions, ranked by amount."""
    return selection.avoidable_transactions(_load_typed_listing(spark, data_dir))


def savings_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each ledger's transactions by potential savings."""
    return selection.savings_opportunities(_load_typed_listing(spark, data_dir))


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the purchase it reverses, leaving unmatched credits for review."""
    return refunds.match_refunds(clean_ledger(spark, data_dir).select(*LISTING_COLUMNS))


def _load_typed_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_filled_ledger(spark, data_dir).select(*TYPED_LISTING_COLUMNS)
