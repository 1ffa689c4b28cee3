"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a single file or a directory."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spendlens.sources.storage import Folder

_RULE_SCHEMA = (
    "priority bigint, rule_pattern string, category string, spend_type string"
)

SCHEMAS = {
    "ledger_txns": (
        "txn_id bigint, ledger_id bigint, txn_date string, description string, amount string, "
        "category string, spend_type string, account string, bank_ref string, "
        "loaded_at timestamp_ntz"
    ),
    "card_a_lines": (
        "line_id bigint, statement_id bigint, ledger_id bigint, txn_date string, "
        "description string, amount string, account string, bank_ref string, "
        "received_at timestamp_ntz"
    ),
    "card_b_lines": (
        "line_id bigint, ledger_id bigint, statement_id bigint, account string, amount string, "
        "description string, txn_date string, memo string, received_at timestamp_ntz"
    ),
    "upload_files": "file_id bigint, ledger_id bigint, received_at timestamp_ntz, csv_text string",
    "review_decisions": (
        "decision_id bigint, txn_id bigint, decision string, category string, spend_type string, "
        "decided_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "merchant_rules": _RULE_SCHEMA,
    "catalog_rules": _RULE_SCHEMA,
    "ledger_rules": f"rule_id bigint, ledger_id bigint, {_RULE_SCHEMA}",
}

# Maps each card issuer to its statement table.
ISSUER_TABLES = {"a": "card_a_lines", "b": "card_b_lines"}

# Default values for columns missing from a file, chosen from the extremes of each type's range.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff\U0010ffff'",
    "bigint": f"{-(2**63)}L",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:59.999998'",
}

# Micro-batch size limit when no file limit is set. This bounds the reprocessing after a failure.
BATCH_BYTES = 64 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Raises an error if any file is missing a column. Otherwise the Parquet reader would fill the
    column with nulls, and cleaning would silently drop every row.
    """
    location = _location(spark, data_dir, name)
    schema = StructType.fromDDL(SCHEMAS[name])
    inferred_df = spark.read.parquet(location.path)
    if missing_columns := [
        column for column in schema.names if column not in inferred_df.columns
    ]:
        raise ValueError(
            f"{location.path} lacks the required columns: {', '.join(missing_columns)}"
        )
    if len(inferred_df._jdf.inputFiles()) > 1:
        _validate_file_columns(
            spark.read.schema(_with_sentinel_defaults(schema)).parquet(location.path)
        )
    return spark.read.schema(schema).parquet(location.path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest first. The query fails if a file is missing a column."""
    location = _location(spark, data_dir, name)
    schema = StructType.fromDDL(SCHEMAS[name])
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    reader = spark.readStream.schema(_with_sentinel_defaults(schema)).options(
        **rate_limit
    )
    # The file source requires a directory or a glob, so use a glob to match a single file.
    stream_df = reader.parquet(
        f"{data_dir}/{{{name}}}.parquet" if location.is_file() else location.path
    )
    validated_df = stream_df.filter(
        F.when(
            _has_missing_column(schema), F.raise_error(_missing_columns_message(schema))
        ).isNull()
    )
    return validated_df.select(
        *[
            F.col(column).alias(column, metadata={"required": True})
            for column in schema.names
        ]
    )


def _validate_file_columns(df: DataFrame) -> None:
    """Scan for missing-column sentinels on the executors and raise an error if any are found.

    Parquet statistics rule out the sentinels, so for a valid file only the footer and the timestamp
    columns are read. Spark does not use statistics for those timestamps.
    """
    timestamp_fields = [
        field for field in df.schema if field.dataType.simpleString() == "timestamp_ntz"
    ]
    other_fields = [field for field in df.schema if field not in timestamp_fields]
    error_dfs = [
        df.filter(_has_missing_column(fields)).select(_missing_columns_message(fields))
        for fields in (other_fields, timestamp_fields)
        if fields
    ]
    if (
        error_message := reduce(DataFrame.union, error_dfs)
        .agg(F.min("complaint"))
        .first()[0]
    ):
        raise ValueError(error_message)


def _with_sentinel_defaults(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(
                f.name, f.dataType, metadata={"EXISTS_DEFAULT": _get_sentinel(f)}
            )
            for f in schema
        ]
    )


def _get_sentinel(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def _has_missing_column(fields: Iterable[StructField]) -> Column:
    return F.expr(
        " OR ".join(f"{field.name} = {_get_sentinel(field)}" for field in fields)
    )


def _missing_columns_message(fields: Iterable[StructField]) -> Column:
    missing_names = F.concat_ws(
        ", ", *[F.when(_has_missing_column([field]), field.name) for field in fields]
    )
    return F.concat(
        "_metadata.file_path", F.lit(" lacks the required columns: "), missing_names
    ).alias("complaint")


def _location(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, data_dir) / f"{name}.parquet"
