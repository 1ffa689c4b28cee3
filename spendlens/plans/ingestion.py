"""Jobs that validate and ingest the CSV files uploaded by households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import cleaning, enrichment, uploads
from spendlens.plans.inputs import load_uploaded_files
from spendlens.sources.storage import materialize, resolve_output_folder
from spendlens.vocabulary import EXPORT_FIELDS

_RECORD_COLUMNS = ("file_id", "record_no", "ledger_id", *EXPORT_FIELDS)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files with differing headers into one DataFrame, keeping the fields as strings."""
    records = uploads.extract_raw_records(load_uploaded_files(spark, data_dir))
    return cleaning.nullify_missing_values(records).select(*_RECORD_COLUMNS)


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and usable record count for each uploaded file."""
    return uploads.build_validation_report(
        materialize(
            load_uploaded_files(spark, data_dir).drop("received_at", "csv_text")
        )
    )


def ingest_csv_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean upload records with date features, the rejected files and per-file row counts."""
    files = materialize(load_uploaded_files(spark, data_dir))
    duplicate_groups = materialize(uploads.group_duplicate_records(files))
    clean_df = cleaning.select_clean_rows(duplicate_groups, "record_no").select(
        *_RECORD_COLUMNS
    )
    written_df = resolve_output_folder(
        spark, output_dir, "ingest_csv_uploads"
    ).write_all(
        {
            "clean_uploads": enrichment.with_date_features(clean_df, names=False),
            "rejected_files": uploads.rejected_files(files),
            "file_counts": uploads.build_validation_report(files, duplicate_groups),
        }
    )[
        "clean_uploads"
    ]
    if not written_df.filter(F.isnotnull(cleaning.invalid_reason())).isEmpty():
        raise ValueError("a stored upload row lacks its date, amount or category")
    return written_df
