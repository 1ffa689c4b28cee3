"""Jobs that clean and enrich the raw ledger and audit the rejected rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.parsing import parse_amount, parse_timestamp
from spendlens.operators import cleaning, enrichment, profiling
from spendlens.plans.inputs import (
    clean_ledger,
    load_filled_ledger,
    load_raw_ledger,
    report_row_counts,
)
from spendlens.sources.storage import materialize, resolve_output_folder

DATE_FORMATS = ("yyyy-M-d", "yyyy-M-d HH:mm:ss", "M/d/yyyy")
PURCHASE_COLUMNS = ("ledger_id", "txn_date", "description", "amount", "category")


def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed, validated and deduplicated ledger and report the row counts."""
    output = resolve_output_folder(spark, output_dir, "clean_transactions")
    observation = Observation()
    written_df = output.write(
        "clean_ledger",
        cleaning.clean(load_raw_ledger(spark, data_dir), counts=observation),
    )
    report_row_counts(output, observation.get)
    return written_df


def enrich_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean ledger enriched with date features and backfilled spend types."""
    output = resolve_output_folder(spark, output_dir, "enrich_transactions")
    return output.write(
        "enriched_ledger", enrichment.enrich(clean_ledger(spark, data_dir))
    )


def parse_dates(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse each raw date against a list of formats, to recover exports that use other date formats."""
    return (
        load_raw_ledger(spark, data_dir)
        .withColumn("parsed", parse_timestamp(F.col("txn_date"), formats))
        .select("txn_id", "ledger_id", F.col("txn_date").alias("raw_date"), "parsed.*")
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw amount with its parsed value, which is null if parsing fails."""
    raw_amount = F.col("amount")
    return load_raw_ledger(spark, data_dir).select(
        "txn_id",
        "ledger_id",
        raw_amount.alias("raw_amount"),
        parse_amount(raw_amount).alias("amount"),
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row with its description trimmed and its category trimmed and title-cased."""
    parsed_df = cleaning.parse_fields(load_raw_ledger(spark, data_dir))
    return parsed_df.select("txn_id", "ledger_id", "description", "category")


def drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed rows that have a date, an amount and a category, without deduplicating."""
    return cleaning.drop_invalid(
        cleaning.parse_fields(load_raw_ledger(spark, data_dir))
    )


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw rows, keeping the first occurrence."""
    return cleaning.dedup_exact(load_raw_ledger(spark, data_dir))


def dedup_on_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = PURCHASE_COLUMNS
) -> DataFrame:
    """Deduplicate clean rows on the given columns, showing where this merges distinct purchases."""
    return cleaning.dedup_on_columns(clean_ledger(spark, data_dir), columns)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, duplicate and clean rows per ledger."""
    return profiling.cleaning_audit(load_raw_ledger(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each export field at the raw, parsed and clean stages."""
    return profiling.null_profile(load_raw_ledger(spark, data_dir))


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows dropped during cleaning, with their raw values and rejection reason."""
    output = resolve_output_folder(spark, output_dir, "rejected_rows")
    written_df = output.write(
        "quarantine", cleaning.rejected_rows(load_raw_ledger(spark, data_dir))
    )
    return written_df.drop("spend_type", "account", "bank_ref", "loaded_at")


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date features for each clean transaction."""
    dates = clean_ledger(spark, data_dir).select("txn_id", "ledger_id", "txn_date")
    return enrichment.with_date_features(dates)


def backfill_spend_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean transaction's spend type, backfilled from its category if missing."""
    return load_filled_ledger(spark, data_dir).select(
        "txn_id", "ledger_id", "category", "spend_type"
    )


def one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each transaction's category and weekday without dropping a reference level.

    The output table has one column per category. Columns that do not fit overflow into ``encoded_ledger_2``
    and so on, keyed by ``txn_id``. The returned DataFrame holds the category indicators in a single array,
    so its schema does not depend on the data.
    """
    output = resolve_output_folder(spark, output_dir, "one_hot")
    transactions = materialize(clean_ledger(spark, data_dir))
    vocabulary = materialize(enrichment.build_category_vocabulary(transactions))
    for table_no, categories in enumerate(
        enrichment.split_category_groups(vocabulary), start=1
    ):
        indicator_columns = enrichment.one_hot_category_columns(categories)
        if table_no == 1:
            encoded_df = enrichment.enrich(transactions).select(
                "*", *indicator_columns, *enrichment.one_hot_weekday_columns()
            )
            output.write("encoded_ledger", encoded_df)
        else:
            output.write(
                f"encoded_ledger_{table_no}",
                transactions.select("txn_id", *indicator_columns),
            )
    output.report("encoded_tables", {"tables": table_no})
    return enrichment.with_category_flags(transactions, vocabulary).select(
        "txn_id",
        "ledger_id",
        "category",
        F.concat(F.lit("cat_"), "category").alias("cat_column"),
        "cat_flags",
        *enrichment.one_hot_weekday_columns(),
    )
