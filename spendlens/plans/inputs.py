"""Shared loaders that build the jobs' lazily evaluated input DataFrames."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import cleaning, enrichment, monthly, statements, uploads
from spendlens.operators.classification import RuleList, classify
from spendlens.sources.csv_files import REQUIRED_HEADERS, read_in_parts
from spendlens.sources.storage import Folder, materialize
from spendlens.sources.tables import ISSUER_TABLES, read_table
from spendlens.vocabulary import TYPED_LISTING_COLUMNS

log = logging.getLogger(__name__)


def to_timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for comparing ingestion times without time zone conversion."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def load_raw_ledger(
    spark: SparkSession, data_dir: str, before: datetime | None = None
) -> DataFrame:
    """Load the raw ledger, optionally filtered to rows with ``loaded_at`` earlier than ``before``."""
    raw_df = read_table(spark, data_dir, "ledger_txns")
    return (
        raw_df
        if before is None
        else raw_df.filter(F.col("loaded_at") < to_timestamp_ntz_literal(before))
    )


def clean_ledger(spark: SparkSession, data_dir: str, gather: bool = False) -> DataFrame:
    """Load valid, typed, deduplicated transactions. ``gather`` co-locates each normal-sized ledger's rows."""
    return cleaning.clean(load_raw_ledger(spark, data_dir), gather=gather)


def report_row_counts(output: Folder, counts: Mapping[str, int]) -> None:
    """Write a run's ``cleaning.row_counts`` to its output folder and warn if any rows were dropped."""
    output.report("row_counts", counts)
    if counts["clean_rows"] < counts["raw_rows"]:
        log.warning(
            "Warning: of %(raw_rows)d rows, %(invalid_rows)d were dropped for an unreadable date or amount "
            "or a missing category, and %(duplicate_rows)d as duplicates",
            counts,
        )


def clean_with_row_counts(
    raw_df: DataFrame, output: Folder
) -> tuple[DataFrame, DataFrame]:
    """Return per-ledger invalid, duplicate and clean row counts and the backfilled transactions in one pass."""
    observation = Observation()
    duplicate_groups = materialize(
        cleaning.group_duplicates(raw_df).observe(observation, *cleaning.row_counts())
    )
    report_row_counts(output, observation.get)
    transactions = enrichment.fill_spend_type(
        cleaning.select_clean_rows(duplicate_groups)
    ).select(*TYPED_LISTING_COLUMNS)
    return (
        duplicate_groups.groupBy("ledger_id")
        .agg(*cleaning.row_counts())
        .drop("raw_rows"),
        transactions,
    )


def load_filled_ledger(
    spark: SparkSession, data_dir: str, gather: bool = False
) -> DataFrame:
    """Load the clean transactions with missing spend types backfilled."""
    return enrichment.fill_spend_type(clean_ledger(spark, data_dir, gather))


def load_monthly_features(
    spark: SparkSession, data_dir: str, before: datetime | None = None
) -> DataFrame:
    """Load the monthly features for each ledger.

    Co-locating a ledger's rows lets the task that cleans them also aggregate its months. Otherwise, each
    task would emit partial aggregates for every month, which is close to reshuffling all transactions.
    """
    transactions = enrichment.fill_spend_type(
        cleaning.clean(load_raw_ledger(spark, data_dir, before), gather=True)
    )
    return monthly.monthly_features(transactions)


def load_monthly_history(
    spark: SparkSession, data_dir: str, before: datetime | None = None
) -> DataFrame:
    """Load each ledger's complete months with outlier flags, lag features and the rolling mean."""
    return monthly.build_monthly_history(load_monthly_features(spark, data_dir, before))


def load_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union the statement lines of all card issuers, with fields as unparsed strings."""
    issuer_dfs = {
        issuer: read_table(spark, data_dir, table_name)
        for issuer, table_name in ISSUER_TABLES.items()
    }
    return statements.union_statements(issuer_dfs)


def load_lines_to_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the statement lines with at least one partition per core.

    Matching a line costs ten times as much as shuffling it, so a few large files are worth repartitioning.
    """
    lines = load_statement_lines(spark, data_dir)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        lines
        if lines.rdd.getNumPartitions() >= parallelism
        else lines.repartition(parallelism, "line_id")
    )


def load_rule_list(
    spark: SparkSession, data_dir: str, table_name: str = "merchant_rules"
) -> RuleList:
    """Load and validate a shared rule list, defaulting to the active merchant rules."""
    return RuleList(read_table(spark, data_dir, table_name))


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the statement lines with the category and spend type assigned by the active rules."""
    return classify(
        load_lines_to_classify(spark, data_dir), load_rule_list(spark, data_dir)
    )


def load_uploaded_files(
    spark: SparkSession,
    data_dir: str | None,
    csv_dir: str | None = None,
    required_headers: Sequence[str] = REQUIRED_HEADERS,
) -> DataFrame:
    """Validate CSV files and parse them into records, reading from ``csv_dir`` if set or else the uploads."""
    if csv_dir:
        return uploads.parse_parts(read_in_parts(spark, csv_dir), required_headers)
    return uploads.parse_files(
        read_table(spark, data_dir, "upload_files"), required_headers
    )
