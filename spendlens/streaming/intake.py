"""Streaming ingestion of ledger rows, uploaded files, statement lines and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.numeric import cast_sums_to_double
from spendlens.operators import (
    classification,
    cleaning,
    corrections,
    statements,
    uploads,
)
from spendlens.plans.cards import LINE_COLUMNS
from spendlens.plans.inputs import load_rule_list
from spendlens.plans.upkeep import open_reviewed_ledger
from spendlens.sources.batches import AppendTable, KeyedTable
from spendlens.sources.storage import materialize, resolve_output_folder
from spendlens.sources.tables import ISSUER_TABLES, stream_table
from spendlens.streaming.dedup import SeenTransactions
from spendlens.streaming.runner import (
    TriggerOptions,
    build_append_writer,
    build_update_writer,
    run,
)


def stream_clean_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Deduplicate and append valid ledger rows, and quarantine invalid rows with the rejection reason."""
    output = resolve_output_folder(spark, output_dir, "stream_clean_transactions")
    raw_df = stream_table(spark, data_dir, "ledger_txns", pace.files_per_batch)
    clean_table = SeenTransactions(output / "clean_rows", raw_df)
    writers = {
        "clean_rows": build_update_writer(raw_df, clean_table.add),
        "invalid_rows": build_append_writer(
            cleaning.invalid_rows(raw_df), output / "invalid_rows"
        ),
    }
    run(output, pace, writers)
    return clean_table.read()


def stream_csv_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Incrementally aggregate uploaded spending by ledger and category, and quarantine rejected files.

    Rows are deduplicated across files.
    """
    output = resolve_output_folder(spark, output_dir, "stream_csv_uploads")
    files_df = uploads.parse_files(
        stream_table(spark, data_dir, "upload_files", pace.files_per_batch)
    )
    group_key = ["ledger_id", "category"]
    records_df = uploads.extract_raw_records(files_df)
    seen_table = SeenTransactions(output / "uploaded_rows", records_df)
    measure_columns = {
        "total_spent": F.col("amount"),
        "transaction_count": F.lit(1),
        "last_date": F.col("txn_date"),
    }

    def aggregate_totals(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in ("total_spent", "transaction_count")
        ]
        return df.groupBy(*group_key).agg(*sums, F.max("last_date").alias("last_date"))

    totals_table = KeyedTable(
        output / "upload_totals",
        group_key,
        aggregate_totals(seen_table.read().withColumns(measure_columns)).schema,
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        # Materialize the records so counting them per ledger doesn't parse the files again.
        new_txns_df = seen_table.add(batch_id, materialize(batch_df))
        totals_table.accumulate(
            batch_id,
            aggregate_totals(new_txns_df.withColumns(measure_columns)),
            aggregate_totals,
        )

    writers = {
        "upload_totals": build_update_writer(records_df, process_batch),
        "refused_files": build_append_writer(
            uploads.rejected_files(files_df), output / "refused_files"
        ),
    }
    run(output, pace, writers)
    return cast_sums_to_double(totals_table.read())


def stream_categorize_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Classify incoming statement lines from all card issuers and populate the manual review queue."""
    output = resolve_output_folder(spark, output_dir, "stream_categorize_statements")
    rules = load_rule_list(spark, data_dir)
    issuer_streams = {
        issuer: stream_table(spark, data_dir, table_name, pace.files_per_batch)
        for issuer, table_name in ISSUER_TABLES.items()
    }
    lines_df = statements.union_statements(issuer_streams).select(*LINE_COLUMNS)
    schema = f"{lines_df.schema.toDDL()}, category string, spend_type string"
    classified_table = AppendTable(output / "categorized_lines", schema)
    review_queue = AppendTable(output / "lines_to_review", schema)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        classified_df = classified_table.append(
            batch_id, classification.classify(batch_df, rules)
        )
        review_queue.append(batch_id, classification.filter_needs_review(classified_df))

    run(
        output,
        pace,
        {"categorized_lines": build_update_writer(lines_df, process_batch)},
    )
    return classified_table.read()


def stream_review_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Upsert manual corrections into the stored ledger, tolerating duplicate and out-of-order decisions.

    The streaming state holds the latest decision for each row. It is applied to the row's original
    values, so a newer correction restores a deleted row and an older decision has no effect.
    """
    output = resolve_output_folder(spark, output_dir, "stream_review_decisions")
    ledger_table, originals_df = open_reviewed_ledger(output, data_dir)
    decisions_df = stream_table(
        spark, data_dir, "review_decisions", pace.files_per_batch
    )

    def process_batch(batch_id: int, latest_decisions_df: DataFrame) -> None:
        # Materialize the batch so Spark knows its size and can broadcast a small one instead of shuffling the ledger.
        ledger_table.upsert(
            batch_id,
            corrections.get_corrected_rows(
                originals_df, materialize(latest_decisions_df)
            ),
        )

    run(
        output,
        pace,
        {
            "reviewed_ledger": build_update_writer(
                corrections.get_latest_decisions(decisions_df), process_batch
            )
        },
    )
    return ledger_table.read()
