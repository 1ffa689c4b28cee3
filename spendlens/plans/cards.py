"""Jobs for card statement classification, rule auditing and ledger reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.numeric import cast_sums_to_double
from spendlens.operators import (
    classification,
    cleaning,
    rule_reports,
    statements,
    uploads,
)
from spendlens.plans.inputs import (
    classified_lines,
    clean_ledger,
    load_lines_to_classify,
    load_rule_list,
    load_statement_lines,
    load_uploaded_files,
)
from spendlens.sources.csv_files import STATEMENT_HEADERS, write_csv
from spendlens.sources.starter_rules import build_starter_rules
from spendlens.sources.storage import (
    Folder,
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from spendlens.sources.tables import ISSUER_TABLES, read_table
from spendlens.vocabulary import UNCATEGORIZED, UNCLASSIFIED

LINE_COLUMNS = (
    "issuer",
    "line_id",
    "ledger_id",
    "txn_date",
    "description",
    "amount",
    "account",
)

_LINE_IDENTITY_COLUMNS = ("issuer", "line_id", "ledger_id", "description")
_REVIEW_COLUMNS = (*LINE_COLUMNS[:-1], "category", "account")
_RULE_RESULT_COLUMNS = ("priority", "category", "spend_type")
_EXPORT_COLUMNS = (
    "issuer",
    "line_id",
    "statement_id",
    "ledger_id",
    "txn_date",
    "description",
    "amount",
    "account",
    "bank_ref",
    "memo",
    "received_at",
)


def union_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the card issuers' exports by column name, since their schemas differ."""
    return load_statement_lines(spark, data_dir).select(*_EXPORT_COLUMNS)


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all statement lines as CSV and return the rows as read back from the export."""
    output = resolve_output_folder(spark, output_dir, "csv_sink")
    return write_csv(union_statements(spark, data_dir), output, "statements_csv")


def classify_merchants(
    spark: SparkSession, data_dir: str, rules: str = "merchant_rules"
) -> DataFrame:
    """Classify each statement line using a shared rule table and record which rule was applied."""
    lines = load_lines_to_classify(spark, data_dir).select(*_LINE_IDENTITY_COLUMNS)
    return classification.classify(lines, load_rule_list(spark, data_dir, rules))


def classify_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each statement line using the proposed catalog of hundreds of merchants."""
    return classify_merchants(spark, data_dir, "catalog_rules")


def classify_with_ledger_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify statement lines using each ledger's own rules, falling back to the shared rules."""
    classified = classification.classify_with_rule_overrides(
        load_lines_to_classify(spark, data_dir),
        own=read_table(spark, data_dir, "ledger_rules"),
        shared=load_rule_list(spark, data_dir),
    )
    return classified.select(
        *_LINE_IDENTITY_COLUMNS, "rule_source", "rule_id", *_RULE_RESULT_COLUMNS
    )


def categorize_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify all statement lines and export them as CSV, with a breakdown and review lists."""
    output = resolve_output_folder(spark, output_dir, "categorize_statements")
    columns = (*_EXPORT_COLUMNS, "category", "spend_type")
    return _export_classified_lines(
        classified_lines(spark, data_dir).select(*columns), LINE_COLUMNS, output
    )


def classify_statement_files(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Classify statement CSV files, parsing each by its own header, and export them with review lists.

    Reads from ``csv_dir`` if set, otherwise from the uploads. The category column is optional; existing
    labels are preserved as ``given_category`` and ``given_spend_type``. Rejected files are quarantined.
    Uses the starter rules if ``data_dir`` is not set.
    """
    output = resolve_output_folder(spark, output_dir, "classify_statement_files")
    rules = (
        load_rule_list(spark, data_dir)
        if data_dir
        else classification.RuleList(build_starter_rules(spark))
    )
    files = materialize(
        load_uploaded_files(spark, data_dir, csv_dir, STATEMENT_HEADERS)
    )
    output.write("rejected_files", uploads.rejected_files(files))
    source_labels = [
        F.col(name).alias(f"given_{name}") for name in ("category", "spend_type")
    ]
    line_columns = ("file_id", "record_no", *LINE_COLUMNS[2:])
    records = cleaning.nullify_missing_values(uploads.extract_raw_records(files))
    records = records.select(
        *line_columns, "bank_ref", *source_labels, *(["path"] if csv_dir else [])
    )
    return _export_classified_lines(
        classification.classify(records, rules, "record_no").drop("priority"),
        line_columns,
        output,
    )


def unclassified_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and count the statement lines that match no merchant rule."""
    lines = classification.filter_unclassified(classified_lines(spark, data_dir))
    return _write_review_list(
        lines.select(*LINE_COLUMNS), output_dir, "unclassified_rows"
    )


def review_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and count the statement lines whose spend type needs manual review."""
    lines = classification.filter_needs_review(classified_lines(spark, data_dir))
    return _write_review_list(
        lines.select(*_REVIEW_COLUMNS), output_dir, "review_queue"
    )


def classification_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count all statement lines by assigned category and spend type."""
    return cast_sums_to_double(
        rule_reports.summarize_by_category(classified_lines(spark, data_dir))
    )


def rule_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which merchant rules are applied, which are shadowed by earlier rules and which never match."""
    return rule_reports.compute_rule_usage(
        load_statement_lines(spark, data_dir), load_rule_list(spark, data_dir)
    )


def reclassification_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the classification changes if the catalog rules replaced the active rules."""
    active_rules = load_rule_list(spark, data_dir)
    catalog_rules = load_rule_list(spark, data_dir, "catalog_rules")
    changes = rule_reports.reclassification_diff(
        load_lines_to_classify(spark, data_dir), active_rules, catalog_rules
    )
    return cast_sums_to_double(changes)


def top_unclassified_merchants(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Rank the unclassified merchants that would benefit most from a new rule."""
    classified = classified_lines(spark, data_dir)
    return cast_sums_to_double(
        rule_reports.top_unclassified_merchants(classified, limit)
    )


def approx_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct descriptions and ledgers per category and month."""
    return rule_reports.approximate_coverage(classified_lines(spark, data_dir))


def dedup_statement_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines from overlapping or resent statements, preserving genuine repeat purchases."""
    return statements.dedup_overlaps(load_statement_lines(spark, data_dir))


def reconcile_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile card statements with the ledger per account and month, reporting gaps on either side."""
    lines = load_statement_lines(spark, data_dir)
    ledger = clean_ledger(spark, data_dir)
    return cast_sums_to_double(statements.reconcile(lines, ledger, list(ISSUER_TABLES)))


def _export_classified_lines(
    classified: DataFrame, line_columns: Sequence[str], output: Folder
) -> DataFrame:
    """Write classified lines as Parquet and CSV, along with row counts, a breakdown and review lists."""
    observation = Observation()
    observed_df = classified.observe(
        observation,
        F.count("*").alias("total_rows"),
        F.count_if(F.col("category") == UNCLASSIFIED).alias("unclassified_rows"),
        F.count_if(F.col("spend_type") == UNCATEGORIZED).alias("review_queue"),
    )
    written_df = output.write("categorized", observed_df)
    report_tables = {
        "classification_breakdown": cast_sums_to_double(
            rule_reports.summarize_by_category(written_df)
        ),
        "unclassified_rows": classification.filter_unclassified(written_df).select(
            *line_columns
        ),
        "review_queue": classification.filter_needs_review(written_df).select(
            *line_columns[:-1], "category", line_columns[-1]
        ),
    }
    run_concurrently(
        output.spark,
        lambda: write_csv(written_df, output, "categorized_csv"),
        lambda: output.write_all(report_tables),
    )
    output.report("line_counts", observation.get)
    return written_df


def _write_review_list(
    lines: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    output = resolve_output_folder(lines.sparkSession, output_dir, name)
    written_df = output.write(name, lines)
    output.report(f"{name}_count", {"lines": written_df.count()})
    return written_df
