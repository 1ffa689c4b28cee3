"""Incremental table maintenance jobs. Each job resumes when rerun with the same ``output_dir``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.numeric import sum_or_zero, cast_sums_to_double
from spendlens.operators import (
    cleaning,
    corrections,
    enrichment,
    monthly,
    statements,
    uploads,
)
from spendlens.operators.classification import classify, reclassify
from spendlens.operators.grouping import anti_join_existing
from spendlens.operators.summaries import sum_spend_by_type
from spendlens.plans import inputs
from spendlens.sources.batches import AppendTable, KeyedTable
from spendlens.sources.loads import LoadLog
from spendlens.sources.storage import (
    Folder,
    materialize,
    resolve_output_folder,
    create_small_dataframe,
)
from spendlens.sources.tables import ISSUER_TABLES, read_table
from spendlens.vocabulary import AVOIDABLE, LEDGER_MONTH, NECESSARY, TRANSACTION_CONTENT

_LEDGER_ROW_KEY = ("origin", "source_id")

# Merged ledgers are written in full, at several stages in some jobs, so compress more than Snappy does.
_MERGED_CODEC = "zstd"


def merge_statements_into_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge classified card statements into the stored ledger, inserting only missing purchases.

    Lines with an unparseable date or amount are quarantined. Ledger rows loaded since the previous run
    are merged first, unless a stored statement line already represents the same purchase.
    """
    output = resolve_output_folder(
        spark, output_dir, "merge_statements_into_ledger", _MERGED_CODEC
    )
    rules = inputs.load_rule_list(spark, data_dir)
    source_rows = _build_opening_ledger(spark, data_dir)
    ledger = AppendTable(output / "merged_ledger", source_rows.schema)

    def merge_new_rows() -> None:
        source_lines = materialize(
            source_rows.withColumns(
                {"issuer": F.col("origin"), "line_id": F.col("source_id")}
            )
        )
        ledger.append(
            ledger.next_batch(),
            statements.find_missing_lines(source_lines, ledger.read(), ["ledger"]),
        )

    _sync_with_ledger(
        output / "merged_loads", data_dir, ledger, source_rows, merge_new_rows
    )
    lines = inputs.load_statement_lines(spark, data_dir)
    output.write("unreadable_lines", statements.unreadable_lines(lines))

    # Most lines are already in the ledger, so classify only the missing ones, using the untrimmed description.
    lines = lines.withColumn("untrimmed", F.col("description"))
    missing_lines = _find_missing_purchases(lines, ledger.read(), carry=["untrimmed"])
    column_swap = {"description": F.col("untrimmed"), "untrimmed": F.col("description")}
    ledger.append(
        ledger.next_batch(),
        classify(missing_lines.withColumns(column_swap), rules).withColumns(
            column_swap
        ),
    )
    return ledger.read()


def append_uploaded_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    received_before: datetime | None = None,
) -> DataFrame:
    """Append unprocessed uploads to the stored ledger, skipping duplicate rows.

    Files are marked as processed only after their rows are written, so an interrupted run is safe to
    retry. Deduplication uses each row's original spend type, stored as ``given_spend_type``. Ledger
    rows loaded since the previous run are deduplicated the same way and appended first.
    """
    output = resolve_output_folder(spark, output_dir, "append_uploaded_batches")
    source_rows = _with_origin(
        inputs.clean_ledger(spark, data_dir), F.lit(0).alias("record_no")
    )
    ledger = AppendTable(
        output / "appended_ledger", _backfill_spend_type(source_rows).schema
    )
    processed_files = AppendTable(
        output / "done_files", "file_id bigint, status string"
    )

    def append_new_rows() -> None:
        batch_id = processed_files.next_batch()
        ledger.append(
            batch_id,
            _backfill_spend_type(
                anti_join_existing(
                    source_rows, read_existing_rows(batch_id), TRANSACTION_CONTENT
                )
            ),
        )
        processed_files.append(
            batch_id, create_small_dataframe(spark, [], processed_files.schema)
        )

    def read_existing_rows(batch_id: int) -> DataFrame:
        return ledger.read(before=batch_id).withColumn(
            "spend_type", F.col("given_spend_type")
        )

    _sync_with_ledger(
        output / "appended_loads",
        data_dir,
        ledger,
        _backfill_spend_type(source_rows),
        append_new_rows,
    )
    batch_id = processed_files.next_batch()

    pending_files = read_table(spark, data_dir, "upload_files").join(
        processed_files.read(), "file_id", "left_anti"
    )
    if received_before is not None:
        pending_files = pending_files.filter(
            F.col("received_at") < inputs.to_timestamp_ntz_literal(received_before)
        )
    parsed_files = materialize(uploads.parse_files(pending_files))
    deduped_records = (
        uploads.extract_clean_records(parsed_files)
        .groupBy(*TRANSACTION_CONTENT)
        .agg(F.min(F.struct("received_at", "file_id", "record_no")).alias("first"))
    )
    new_rows = anti_join_existing(
        deduped_records, read_existing_rows(batch_id), TRANSACTION_CONTENT
    ).select(
        F.lit("upload").alias("origin"),
        F.col("first.file_id").alias("source_id"),
        "first.record_no",
        *TRANSACTION_CONTENT,
    )
    ledger.append(batch_id, _backfill_spend_type(new_rows))
    rejected_files = uploads.rejected_files(parsed_files)
    quarantine = AppendTable(output / "rejected_uploads", rejected_files.schema)
    quarantine.append(
        batch_id,
        rejected_files.join(quarantine.read(before=batch_id), "file_id", "left_anti"),
    )
    processed_files.append(batch_id, parsed_files)
    return ledger.read().drop("given_spend_type")


def apply_review_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply manual corrections to the stored ledger and write out the decisions that cannot be applied.

    Decisions are always applied to a row's original values, so the job is idempotent.
    """
    output = resolve_output_folder(spark, output_dir, "apply_review_decisions")
    ledger, original_rows = open_reviewed_ledger(output, data_dir)
    decisions = read_table(spark, data_dir, "review_decisions")
    changes = corrections.get_corrected_rows(
        original_rows, corrections.get_latest_decisions(decisions)
    )
    ledger.upsert(ledger.changes.next_batch(), changes)
    output.write(
        "unused_decisions", corrections.unused_decisions(decisions, original_rows)
    )
    return ledger.read()


def open_reviewed_ledger(output: Folder, data_dir: str) -> tuple[KeyedTable, DataFrame]:
    """Return the reviewed ledger table and its original, uncorrected rows.

    If rows were loaded since the previous run, write a new snapshot with all decisions to date applied.
    """
    transactions = inputs.load_filled_ledger(output.spark, data_dir)
    unreviewed_rows = transactions.withColumn("decision_id", F.lit(None).cast("bigint"))
    ledger = KeyedTable(output / "reviewed_ledger", ["txn_id"], unreviewed_rows.schema)

    def rebuild_snapshot() -> None:
        latest_decisions = corrections.get_latest_decisions(
            read_table(output.spark, data_dir, "review_decisions")
        )
        ledger.replace(
            corrections.apply_decisions(
                output.write("undecided_ledger", transactions), latest_decisions
            )
        )

    _sync_with_ledger(
        output / "reviewed_loads",
        data_dir,
        ledger.snapshots,
        unreviewed_rows,
        rebuild_snapshot,
    )
    if output.current_version("undecided_ledger"):
        return ledger, output.read("undecided_ledger")
    return ledger, ledger.snapshots.read(before=0).drop("decision_id")


def refresh_monthly_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2026, 4, 1),
) -> DataFrame:
    """Write the monthly features as of ``cutoff``, then update them incrementally with later rows.

    ``refresh_status`` marks each month as inserted, updated or unchanged relative to the initial table.
    """
    output = resolve_output_folder(spark, output_dir, "refresh_monthly_features")
    raw_df = inputs.load_raw_ledger(spark, data_dir)
    update_monthly_table(output, raw_df, until=cutoff)
    monthly_table = update_monthly_table(output, raw_df)
    initial_counts = monthly_table.read(before=1).select(
        *LEDGER_MONTH, F.col("num_transactions").alias("first_count")
    )
    status = (
        F.when(F.isnull("first_count"), "inserted")
        .when(F.col("num_transactions") > F.col("first_count"), "updated")
        .otherwise("unchanged")
    )
    joined_df = monthly_table.read().join(initial_counts, list(LEDGER_MONTH), "left")
    return cast_sums_to_double(
        joined_df.withColumn("refresh_status", status).drop("first_count")
    )


def update_monthly_table(
    output: Folder, raw_df: DataFrame, until: datetime | None = None
) -> KeyedTable:
    """Merge unprocessed rows loaded before ``until`` into the stored monthly features.

    Only load dates with new rows are parsed, and only affected months are written. The cleaned rows
    are persisted so that later runs can detect duplicates and reprocessed rows.
    """
    if until is not None:
        raw_df = raw_df.filter(
            F.col("loaded_at") < inputs.to_timestamp_ntz_literal(until)
        )
    load_log = LoadLog(output / "progress", raw_df)
    batch_id = load_log.batch
    cleaned_df = cleaning.clean(load_log.unread())
    monthly_table = KeyedTable(
        output / "monthly_features",
        LEDGER_MONTH,
        _aggregate_monthly_features(cleaned_df).schema,
    )
    if load_log.grown_days or not batch_id:
        processed_rows = AppendTable(output / "counted_rows", cleaned_df.schema)
        new_rows = (
            anti_join_existing(
                cleaned_df, processed_rows.read(before=batch_id), TRANSACTION_CONTENT
            )
            if batch_id
            else cleaned_df
        )
        monthly_table.accumulate(
            batch_id,
            _aggregate_monthly_features(processed_rows.append(batch_id, new_rows)),
            monthly.add_up_months,
        )
        load_log.record()
    return monthly_table


def month_end_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the month-end close: classify and merge statements, apply corrections, publish monthly totals.

    Each stage is checkpointed to a table and skipped on restart, so every close needs a new
    ``output_dir``. The totals are published only after they reconcile with the ledger.
    """
    output = resolve_output_folder(spark, output_dir, "month_end_close", _MERGED_CODEC)
    closed_ledger = output.write_once(
        "closed_ledger", lambda: _build_closing_ledger(output, data_dir)
    )
    return output.write_once(
        "monthly_totals",
        lambda: cast_sums_to_double(_validated_monthly_totals(closed_ledger)),
    )


def apply_rule_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: str = "catalog_rules",
) -> DataFrame:
    """Reclassify the stored ledger with a new rule list and restate the months whose labels change.

    The ledger is built as in ``month_end_close``, so each change needs a new ``output_dir``. Manual corrections
    and household-assigned labels are preserved. Rows are always relabelled from the initial snapshot,
    so a repeated or resumed run produces the same ``relabelled_ledger`` and ``restated_totals``.
    """
    output = resolve_output_folder(
        spark, output_dir, "apply_rule_change", _MERGED_CODEC
    )
    old_rules = inputs.load_rule_list(spark, data_dir)
    new_rules = inputs.load_rule_list(spark, data_dir, rules)
    ledger = _get_or_create_table(
        output / "relabelled_ledger",
        _LEDGER_ROW_KEY,
        lambda: _build_closing_ledger(output, data_dir),
    )
    initial_rows = ledger.read(before=0)
    totals = _get_or_create_table(
        output / "restated_totals",
        LEDGER_MONTH,
        lambda: cast_sums_to_double(_validated_monthly_totals(initial_rows)),
    )

    reclassified_df = output.write(
        "label_changes",
        reclassify(
            initial_rows, old_rules, new_rules, F.isnotnull("decision_id"), "source_id"
        ),
    )
    changed_rows = ledger.upsert(0, reclassified_df.filter("status = 'relabelled'"))
    affected_months = changed_rows.select("ledger_id", monthly.year_month()).distinct()
    totals.upsert(
        0,
        cast_sums_to_double(
            _monthly_totals(reclassified_df).join(
                affected_months, list(LEDGER_MONTH), "left_semi"
            )
        ),
    )
    label_columns = ("old_category", "old_spend_type", "category", "spend_type")
    return reclassified_df.select(
        *_LEDGER_ROW_KEY,
        "ledger_id",
        "txn_date",
        "description",
        "amount",
        *label_columns,
        "status",
    )


def _get_or_create_table(
    folder: Folder, key: Sequence[str], build_initial_rows: Callable[[], DataFrame]
) -> KeyedTable:
    """Return the keyed table in ``folder``, initialising it from ``build_initial_rows`` if it does not exist."""
    snapshots = KeyedTable(folder, key).snapshots
    initial_rows = (
        snapshots.read(before=0) if snapshots.batches() else build_initial_rows()
    )
    table = KeyedTable(folder, key, initial_rows.schema)
    table.snapshots.start_with(initial_rows)
    return table


def _sync_with_ledger(
    log_folder: Folder,
    data_dir: str,
    table: AppendTable,
    initial_rows: DataFrame,
    on_new_rows: Callable[[], None],
) -> None:
    """Initialise ``table`` with ``initial_rows``; on later runs, call ``on_new_rows`` if the raw ledger has grown."""
    load_log = LoadLog(log_folder, inputs.load_raw_ledger(log_folder.spark, data_dir))
    if not table.batches():
        table.start_with(initial_rows)
    elif load_log.grown_days:
        on_new_rows()
    if load_log.grown_days:
        load_log.record()


def _build_closing_ledger(output: Folder, data_dir: str) -> DataFrame:
    spark = output.spark
    lines = output.write_once(
        "classified_lines", lambda: inputs.classified_lines(spark, data_dir)
    )
    opening_ledger = output.write_once(
        "opening_ledger", lambda: _build_opening_ledger(spark, data_dir)
    )
    # Match statements against the ledger before deletions are applied, so deleted rows are not reinserted.
    new_rows = _find_missing_purchases(
        lines, opening_ledger, ["category", "spend_type"]
    ).select(opening_ledger.columns)
    latest_decisions = corrections.get_latest_decisions(
        read_table(spark, data_dir, "review_decisions")
    )
    ledger_with_txn_id = opening_ledger.withColumn("txn_id", F.col("source_id"))
    corrected_rows = corrections.apply_decisions(
        ledger_with_txn_id, latest_decisions
    ).drop("txn_id")
    return corrected_rows.unionByName(new_rows, allowMissingColumns=True)


def _with_origin(transactions: DataFrame, *extra_columns: Column) -> DataFrame:
    lineage_columns = [
        F.lit("ledger").alias("origin"),
        F.col("txn_id").alias("source_id"),
        *extra_columns,
    ]
    return transactions.select(*lineage_columns, *TRANSACTION_CONTENT)


def _build_opening_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    opening_ledger = _with_origin(
        inputs.load_filled_ledger(spark, data_dir, gather=True)
    ).drop("bank_ref")
    # Sorting clusters identical strings, which improves compression in all downstream tables and shuffles.
    return opening_ledger.sortWithinPartitions("ledger_id", "description", "account")


def _backfill_spend_type(df: DataFrame) -> DataFrame:
    return enrichment.fill_spend_type(
        df.withColumn("given_spend_type", F.col("spend_type"))
    )


def _aggregate_monthly_features(transactions: DataFrame) -> DataFrame:
    return monthly.monthly_features(enrichment.fill_spend_type(transactions))


def _find_missing_purchases(
    lines: DataFrame, ledger: DataFrame, carry: Sequence[str]
) -> DataFrame:
    """Return the statement lines missing from the ledger, with ``origin`` and ``source_id`` added."""
    missing_lines = statements.find_missing_lines(
        materialize(statements.dedup_overlaps(lines, carry)),
        ledger,
        list(ISSUER_TABLES),
    )
    return missing_lines.withColumns(
        {"origin": F.col("issuer"), "source_id": F.col("line_id")}
    )


def _monthly_totals(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("ledger_id", monthly.year_month()).agg(
        F.sum("amount").alias("total_spend"),
        F.count("*").alias("num_transactions"),
        sum_spend_by_type(AVOIDABLE).alias("avoidable_spend"),
        sum_spend_by_type(NECESSARY).alias("necessary_spend"),
        F.count_if(F.col("origin") != "ledger").alias("added_rows"),
        F.count("decision_id").alias("fixed_rows"),
    )


def _validated_monthly_totals(ledger: DataFrame) -> DataFrame:
    totals = materialize(_monthly_totals(ledger))
    actual = tuple(
        totals.agg(sum_or_zero("total_spend"), sum_or_zero("num_transactions")).first()
    )
    expected = tuple(ledger.agg(sum_or_zero("amount"), F.count("*")).first())
    if actual != expected:
        raise ValueError(
            f"monthly totals {actual} do not add up to the ledger's {expected}"
        )
    return totals
