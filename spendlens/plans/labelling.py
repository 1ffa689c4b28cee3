"""Jobs that learn from household-assigned categories to label lines that match no rule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import classification, suggestions
from spendlens.plans.inputs import classified_lines, clean_ledger, load_filled_ledger
from spendlens.sources.storage import materialize, resolve_output_folder
from spendlens.sources.tables import read_table
from spendlens.vocabulary import LISTING_COLUMNS


def suggest_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_before: date = date(2026, 1, 1),
) -> DataFrame:
    """Suggest categories for unclassified lines, training on labelled ledger rows before ``learn_before``.

    The remaining labelled rows also get suggestions and serve as the test set for the reported accuracy.
    """
    output = resolve_output_folder(spark, output_dir, "suggest_categories")
    labelled_df = materialize(
        suggestions.filter_labelled_rows(clean_ledger(spark, data_dir))
    )
    is_training = F.col("txn_date") < learn_before
    test_df = labelled_df.filter(~is_training).select(
        F.lit("ledger").alias("origin"),
        F.col("txn_id").alias("source_id"),
        "ledger_id",
        "description",
        F.col("category").alias("actual_category"),
    )
    unclassified_df = (
        classification.filter_unclassified(classified_lines(spark, data_dir))
        .filter(F.isnotnull("description"))
        .select("issuer", "line_id", "ledger_id", "description")
        .withColumnsRenamed({"issuer": "origin", "line_id": "source_id"})
    )
    inference_df = test_df.unionByName(unclassified_df, allowMissingColumns=True)
    suggestions_df = suggestions.suggest_categories(
        labelled_df.filter(is_training), inference_df, "source_id"
    )
    written_df = output.write("suggestions", suggestions_df)
    is_correct = (F.col("suggested_category") == F.col("actual_category")).cast("int")
    accuracy_df = written_df.agg(
        F.count(is_correct).alias("test_rows"), F.avg(is_correct).alias("accuracy")
    )
    output.report("accuracy", accuracy_df.first().asDict())
    return written_df


def suggest_merchant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of unclassified merchants and suggest rules to append to the active list."""
    max_priority = (
        read_table(spark, data_dir, "merchant_rules").agg(F.max("priority")).first()[0]
    )
    return suggestions.suggest_rules(
        classification.filter_unclassified(classified_lines(spark, data_dir)),
        suggestions.filter_labelled_rows(load_filled_ledger(spark, data_dir)),
        after_priority=max_priority or 0,
    )


def miscategorized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows whose category differs from their merchant's dominant one, for manual review."""
    return suggestions.find_miscategorized_rows(
        clean_ledger(spark, data_dir).select(*LISTING_COLUMNS)
    )
