"""Card statement operators: union issuer exports, deduplicate overlaps and reconcile with the ledger.

Identical lines may be genuine repeat purchases, so these operators compare *counts* of identical
lines rather than matching lines one-to-one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.cleaning import (
    drop_invalid,
    invalid_rows,
    nullify_missing_values,
    parse_fields,
)
from spendlens.operators.grouping import apply_per_ledger, salted_join, with_rank
from spendlens.operators.monthly import year_month
from spendlens.sources.storage import materialize

# A statement line and a ledger row that match on these columns represent the same purchase.
PURCHASE_KEY = ("ledger_id", "account", "txn_date", "description", "amount")

_DEDUP_KEY = (*PURCHASE_KEY, "issuer")
_REQUIRED_COLUMNS = ("txn_date", "amount")


def union_statements(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the exports by column name, adding ``issuer`` and converting missing-value markers to null.

    Columns absent from an export are null in its rows. Supports streaming DataFrames.
    """
    tagged_dfs = [
        nullify_missing_values(lines).select(F.lit(issuer).alias("issuer"), "*")
        for issuer, lines in exports.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines whose date or amount is missing or unparseable, with a ``reason`` column."""
    return invalid_rows(lines, _REQUIRED_COLUMNS)


def dedup_overlaps(
    lines: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse the lines, drop invalid ones and deduplicate across overlapping statements.

    For each group of identical lines, keep all those from the statement that contains the most,
    breaking ties by lowest ``statement_id``. This preserves repeat purchases while ignoring resent
    statements. ``statement_count`` is the number of statements containing the line.
    ``passthrough_columns`` are included unchanged.
    """
    valid_lines = drop_invalid(
        parse_fields(lines, verbatim=["issuer", *passthrough_columns]),
        _REQUIRED_COLUMNS,
    )
    return (
        apply_per_ledger(
            valid_lines,
            _with_overlaps_via_window,
            _with_overlaps_via_join,
            sized_by=lines,
        )
        .filter("fullest IS NULL OR statement_id = fullest")
        .fillna(1, "statement_count")
        .select(
            "issuer",
            "line_id",
            "statement_id",
            *PURCHASE_KEY,
            "statement_count",
            *passthrough_columns,
        )
    )


def reconcile(lines: DataFrame, ledger: DataFrame, issuers: Sequence[str]) -> DataFrame:
    """Count and sum matched, statement-only and ledger-only purchases per ledger, account and month.

    ``lines`` are the unparsed lines of the ``issuers``. For each purchase and issuer, ``dedup_overlaps``
    would keep the maximum per-statement line count, so that count is computed directly by aggregation.
    """
    valid_lines = drop_invalid(
        parse_fields(lines, verbatim=["issuer"]), _REQUIRED_COLUMNS
    )
    counts_by_statement = valid_lines.groupBy(
        *PURCHASE_KEY, "issuer", "statement_id"
    ).count()
    max_counts = [
        F.max(F.when(F.col("issuer") == issuer, F.col("count")).otherwise(0))
        for issuer in issuers
    ]
    purchases = (
        counts_by_statement.unionByName(
            ledger.select(*PURCHASE_KEY), allowMissingColumns=True
        )
        .groupBy(*PURCHASE_KEY)
        .agg(
            sum(max_counts).alias("on_statements"),
            F.count_if(F.isnull("issuer")).alias("in_ledger"),
        )
    )
    matched_count = F.least("on_statements", "in_ledger")
    counts_by_status = {
        "matched": matched_count,
        "statement_only": F.col("on_statements") - matched_count,
        "ledger_only": F.col("in_ledger") - matched_count,
    }
    return purchases.groupBy("ledger_id", "account", year_month()).agg(
        *[
            F.sum(count).alias(f"{status}_rows")
            for status, count in counts_by_status.items()
        ],
        *[
            F.sum(count * F.col("amount")).alias(f"{status}_amount")
            for status, count in counts_by_status.items()
        ],
    )


def find_missing_lines(
    lines: DataFrame, ledger: DataFrame, issuers: Sequence[str]
) -> DataFrame:
    """Return the lines of the ``issuers`` that are not yet in the ledger.

    ``ledger`` must have ``origin`` and ``source_id`` columns. If it contains a purchase m times, the
    first m lines for that purchase, ordered by issuer and ``line_id``, are treated as already present.
    Previously merged lines sort first, so no line is inserted twice.
    """
    both = lines.withColumn("is_line", F.lit(True)).unionByName(
        ledger.select(*PURCHASE_KEY, F.lit(False).alias("is_line")),
        allowMissingColumns=True,
    )
    candidates = materialize(
        apply_per_ledger(
            both, _missing_lines_via_window, _missing_lines_via_join
        ).select(*lines.columns, "in_ledger")
    )
    already_merged = ledger.filter(F.col("origin").isin(*issuers)).select(
        F.col("origin").alias("issuer"),
        F.col("source_id").alias("line_id"),
        F.lit(True).alias("is_merged"),
    )
    candidates = candidates.join(already_merged, ["issuer", "line_id"], "left")
    sort_order = [F.desc_nulls_last("is_merged"), "issuer", "line_id"]
    ranked = with_rank(candidates, PURCHASE_KEY, sort_order, "place")
    return ranked.filter("place > in_ledger").select(*lines.columns)


def _most_complete_statement_id() -> Column:
    return F.min_by("statement_id", F.struct(-F.col("count"), "statement_id"))


def _with_overlaps_via_window(lines: DataFrame) -> DataFrame:
    """Add ``fullest`` (the statement with the most lines) and ``statement_count`` per deduplication key."""
    key_window = Window.partitionBy(*_DEDUP_KEY)
    ordered_window = key_window.orderBy("statement_id")
    statement_window = ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
    counts = {
        "count": F.count("*").over(statement_window),
        "nth": F.dense_rank().over(ordered_window).cast("bigint"),
    }
    overlaps = {
        "fullest": _most_complete_statement_id().over(key_window),
        "statement_count": F.max("nth").over(key_window),
    }
    return lines.withColumns(counts).withColumns(overlaps).drop(*counts)


def _with_overlaps_via_join(lines: DataFrame) -> DataFrame:
    """Skew-safe variant of ``_with_overlaps_via_window``; adds nulls for keys found in only one statement."""
    overlaps = materialize(
        lines.groupBy(*_DEDUP_KEY, "statement_id")
        .count()
        .groupBy(*_DEDUP_KEY)
        .agg(
            _most_complete_statement_id().alias("fullest"),
            F.count("*").alias("statement_count"),
        )
        .filter("statement_count > 1")
    )
    return salted_join(lines, overlaps, _DEDUP_KEY, "line_id", "left")


def _purchase_counts() -> dict[str, Column]:
    return {
        "on_statements": F.count_if("is_line"),
        "in_ledger": F.count_if(~F.col("is_line")),
    }


def _missing_lines_via_window(both: DataFrame) -> DataFrame:
    """Filter the union of lines and ledger rows to lines whose ``on_statements`` count exceeds ``in_ledger``."""
    counts = {
        name: count.over(Window.partitionBy(*PURCHASE_KEY))
        for name, count in _purchase_counts().items()
    }
    return both.withColumns(counts).filter("is_line AND on_statements > in_ledger")


def _missing_lines_via_join(both: DataFrame) -> DataFrame:
    """Skew-safe variant of ``_missing_lines_via_window`` for purchases repeated any number of times."""
    counts = [count.alias(name) for name, count in _purchase_counts().items()]
    missing_purchases = materialize(
        both.groupBy(*PURCHASE_KEY).agg(*counts).filter("on_statements > in_ledger")
    )
    return salted_join(
        both.filter("is_line"), missing_purchases, PURCHASE_KEY, "line_id"
    )
