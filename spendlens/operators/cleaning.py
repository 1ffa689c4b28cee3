"""Parse, validate and deduplicate raw export rows into typed transactions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from spendlens.functions.barriers import filter_without_pushdown
from spendlens.functions.numeric import MONEY, sum_or_zero, sum_where
from spendlens.functions.parsing import parse_amount, parse_date, parse_timestamp
from spendlens.functions.text import is_not_missing, null_if_missing, strip, tidy_label
from spendlens.operators.grouping import apply_per_ledger, salted_join
from spendlens.sources.storage import materialize

# Maps each required field to the rejection reason reported when it is null.
INVALID_REASONS = {
    "txn_date": "bad_date",
    "amount": "bad_amount",
    "category": "no_category",
}

# Excluded from the deduplication key, since load time has no bearing on whether rows are duplicates.
_LOAD_TIME_COLUMN = "loaded_at"


def nullify_missing_values(raw: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in every string column, leaving other values unchanged."""
    return raw.withColumns(_nullify_missing_exprs(raw))


def parse_dates_with_formats(raw: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Parse ``txn_date`` using formats other than year-month-day. Call this before ``clean``.

    Any time of day is kept in ``txn_time``, so identical purchases at different times are not deduplicated.
    """
    timestamped_df = raw.withColumn(
        "txn_time", parse_timestamp(F.col("txn_date"), formats)["parsed_at"]
    )
    return timestamped_df.withColumn("txn_date", F.col("txn_time").cast("date"))


def parse_fields(raw: DataFrame, verbatim: Sequence[str] = ()) -> DataFrame:
    """Parse dates and amounts, trim descriptions and normalise categories, without dropping rows.

    Missing-value markers and unparseable values become null, except in the ``verbatim`` columns.
    Dates and amounts that are already typed are only cast.
    """
    column_exprs = {
        name: expr
        for name, expr in _nullify_missing_exprs(raw).items()
        if name not in verbatim
    }
    txn_date = F.col("txn_date")
    amount = F.col("amount")
    column_exprs["txn_date"] = (
        parse_date(txn_date) if "txn_date" in column_exprs else txn_date.cast("date")
    )
    column_exprs["amount"] = (
        parse_amount(amount) if "amount" in column_exprs else amount.try_cast(MONEY)
    )
    for name, normalise in (("description", strip), ("category", tidy_label)):
        if name in column_exprs:
            column_exprs[name] = F.when(
                is_not_missing(F.col(name)), normalise(F.col(name))
            )
    return raw.withColumns(column_exprs)


def invalid_reason(required_fields: Iterable[str] = INVALID_REASONS) -> Column:
    """Return the rejection reason for a parsed row's first null required field, or null if it is valid."""
    return F.coalesce(
        *[F.when(F.isnull(field), INVALID_REASONS[field]) for field in required_fields]
    )


def drop_invalid(
    parsed: DataFrame, required_fields: Iterable[str] = INVALID_REASONS
) -> DataFrame:
    """Drop rows with a null required field (by default: date, amount or category)."""
    return filter_without_pushdown(parsed, F.isnull(invalid_reason(required_fields)))


def dedup_exact(df: DataFrame, id_column: str = "txn_id") -> DataFrame:
    """Remove exact duplicates, keeping the lowest id. Nulls compare as equal."""
    dedup_columns = get_dedup_columns(df, id_column)

    def keep_min_id(subset_df: DataFrame) -> DataFrame:
        return (
            subset_df.groupBy(*dedup_columns)
            .agg(F.min(id_column).alias(id_column))
            .select(id_column, *dedup_columns)
        )

    return (
        keep_min_id(df)
        if id_column == "ledger_id"
        else apply_per_ledger(df, keep_min_id)
    )


def group_duplicates(raw: DataFrame, id_column: str = "txn_id") -> DataFrame:
    """Return each distinct parsed row with its count (``copies``) and, if valid, its lowest id.

    Validity is checked inside the aggregation. A filter would be pushed below the projection,
    causing every date, amount and category to be parsed twice.
    """
    return _group_parsed_duplicates(parse_fields(raw), id_column)


def select_clean_rows(grouped_df: DataFrame, id_column: str = "txn_id") -> DataFrame:
    """Select the valid, deduplicated rows from the output of ``group_duplicates``."""
    valid_df = grouped_df.filter(F.isnotnull(id_column)).drop("copies")
    return valid_df.select(id_column, *get_dedup_columns(valid_df, id_column))


def row_counts(id_column: str = "txn_id") -> list[Column]:
    """Return aggregates that count raw, invalid, duplicate and clean rows from ``group_duplicates`` output."""
    is_valid = F.isnotnull(id_column)
    return [
        sum_or_zero("copies").alias("raw_rows"),
        sum_where(~is_valid, "copies").alias("invalid_rows"),
        (sum_where(is_valid, "copies") - F.count(id_column)).alias("duplicate_rows"),
        F.count(id_column).alias("clean_rows"),
    ]


def clean(
    raw: DataFrame,
    id_column: str = "txn_id",
    counts: Observation | None = None,
    gather: bool = False,
) -> DataFrame:
    """Parse fields, drop invalid rows and deduplicate in a single shuffle, keeping the lowest id.

    ``counts`` is populated with the ``row_counts`` metrics by the first action on the result. ``gather``
    partitions the rows via ``apply_per_ledger``, which costs an extra count but pays off if the result
    is persisted for further processing.
    """
    if gather:
        grouped_df = apply_per_ledger(
            parse_fields(raw),
            partial(_group_parsed_duplicates, id_column=id_column),
            sized_by=raw,
        )
    else:
        grouped_df = group_duplicates(raw, id_column)
    if counts is not None:
        grouped_df = grouped_df.observe(counts, *row_counts(id_column))
    return select_clean_rows(grouped_df, id_column)


def invalid_rows(
    raw: DataFrame, required_fields: Iterable[str] = INVALID_REASONS
) -> DataFrame:
    """Return the raw rows with a missing or unparseable required field, unmodified, plus a ``reason``."""
    return (
        _with_invalid_reason(raw, required_fields)
        .filter(F.isnotnull("reason"))
        .select("raw.*", "reason")
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return every raw row that ``clean`` drops, unmodified, plus a ``reason``.

    For duplicates, ``kept_txn_id`` identifies the row that was retained.
    """
    duplicate_reason = F.when(F.col("txn_id") != F.col("kept_txn_id"), "duplicate")
    return (
        apply_per_ledger(raw, _with_kept_id_via_window, _with_kept_id_via_join)
        .select(
            "raw.*",
            F.coalesce("reason", duplicate_reason).alias("reason"),
            "kept_txn_id",
        )
        .filter(F.isnotnull("reason"))
    )


def dedup_on_columns(transactions_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns``, keeping the row with the lowest ``txn_id``.

    ``copies`` counts the rows in each group and ``distinct_refs`` their distinct bank references.
    More than one reference means that separate purchases were treated as duplicates.
    """
    other_columns = [
        name for name in transactions_df.columns if name not in ("txn_id", *columns)
    ]
    return (
        transactions_df.groupBy(*columns)
        .agg(
            F.min(F.struct("txn_id", *other_columns)).alias("first"),
            F.count("*").alias("copies"),
            F.count_distinct("bank_ref").alias("distinct_refs"),
        )
        .select("*", "first.*")
        .select(*transactions_df.columns, "copies", "distinct_refs")
    )


def get_dedup_columns(df: DataFrame, id_column: str = "txn_id") -> list[str]:
    """Return the deduplication key columns, quoted because exports can use arbitrary column names."""
    return [
        _quote_identifier(name)
        for name in df.columns
        if name not in (id_column, _LOAD_TIME_COLUMN)
    ]


def _group_parsed_duplicates(parsed: DataFrame, id_column: str) -> DataFrame:
    return parsed.groupBy(*get_dedup_columns(parsed, id_column)).agg(
        F.min(F.when(F.isnull(invalid_reason()), F.col(id_column))).alias(id_column),
        F.count("*").alias("copies"),
    )


def _with_invalid_reason(
    raw: DataFrame, required_fields: Iterable[str] = INVALID_REASONS
) -> DataFrame:
    """Parse the rows, adding a ``reason`` (null if valid) and the original values as a ``raw`` struct."""
    return parse_fields(raw.withColumn("raw", F.struct("*"))).withColumn(
        "reason", invalid_reason(required_fields)
    )


def _with_kept_id_via_window(raw: DataFrame) -> DataFrame:
    """Apply ``_with_invalid_reason`` and add ``kept_txn_id``, the lowest id in a valid row's duplicate group."""
    min_valid_id = F.min(F.when(F.isnull("reason"), F.col("txn_id")))
    return _with_invalid_reason(raw).withColumn(
        "kept_txn_id", min_valid_id.over(Window.partitionBy(*get_dedup_columns(raw)))
    )


def _with_kept_id_via_join(raw: DataFrame) -> DataFrame:
    """Skew-safe variant of ``_with_kept_id_via_window``. ``kept_txn_id`` is null for rows without duplicates."""
    duplicated_df = select_clean_rows(group_duplicates(raw).filter("copies > 1"))
    kept_ids_df = materialize(duplicated_df.withColumnRenamed("txn_id", "kept_txn_id"))
    return salted_join(
        _with_invalid_reason(raw),
        kept_ids_df,
        duplicated_df.drop("txn_id").columns,
        "txn_id",
        "left",
    )


def _nullify_missing_exprs(raw: DataFrame) -> dict[str, Column]:
    string_columns = [name for name, dtype in raw.dtypes if dtype == "string"]
    return {
        name: null_if_missing(F.col(_quote_identifier(name))) for name in string_columns
    }


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
