"""Jobs that detect anomalous transaction amounts within each category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import anomalies as scoring
from spendlens.plans.inputs import clean_ledger, load_filled_ledger
from spendlens.sources.storage import resolve_output_folder
from spendlens.vocabulary import LISTING_COLUMNS, TYPED_LISTING_COLUMNS, ALL_LEDGERS


def category_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each transaction amount within its ledger and category."""
    amounts = clean_ledger(spark, data_dir).select(
        "txn_id", "ledger_id", "category", "amount"
    )
    return scoring.category_zscores(amounts)


def anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = scoring.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Write and count the transactions with unusually high amounts for their ledger and category."""
    output = resolve_output_folder(spark, output_dir, "anomalies")
    transactions = load_filled_ledger(spark, data_dir).select(*TYPED_LISTING_COLUMNS)
    written_df = output.write(
        "anomalies", scoring.find_anomalies(transactions, threshold)
    )
    output.report(
        "anomaly_count", {"threshold": threshold, "anomalies": written_df.count()}
    )
    return written_df


def overall_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = scoring.DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the transactions with unusually high amounts for their category across all ledgers."""
    transactions = load_filled_ledger(spark, data_dir).select(*TYPED_LISTING_COLUMNS)
    return scoring.find_anomalies(transactions, threshold, ALL_LEDGERS)


def peel_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = scoring.ITERATIVE_THRESHOLD
) -> DataFrame:
    """Find anomalies masked by larger ones by iteratively removing flagged rows and rescoring the rest."""
    return scoring.peel_anomalies(
        clean_ledger(spark, data_dir).select(*LISTING_COLUMNS), threshold
    )
