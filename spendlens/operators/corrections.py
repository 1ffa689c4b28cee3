"""Apply manual corrections to ledger rows: update their labels or remove rows that are not expenses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.text import null_if_blank, null_if_missing, tidy_label
from spendlens.operators.grouping import salted_join, sparse_left_join
from spendlens.vocabulary import IS_DELETED_COLUMN

FIX = "fix"
REMOVE_ACTION = "remove"


def get_latest_decisions(decisions_df: DataFrame) -> DataFrame:
    """Return the latest valid decision per ``txn_id``, breaking ties by the highest ``decision_id``.

    This is a max aggregation, so it tolerates duplicate and out-of-order delivery and also works on
    streaming DataFrames. Missing or blank new values become null.
    """
    latest_decision = F.max(
        F.struct("decided_at", "decision_id", "decision", "category", "spend_type")
    )
    category, spend_type = (
        null_if_blank(null_if_missing(F.col(f"latest.{name}")))
        for name in ("category", "spend_type")
    )
    return (
        decisions_df.filter(
            F.col("decision").isin(FIX, REMOVE_ACTION) & F.isnotnull("txn_id")
        )
        .groupBy("txn_id")
        .agg(latest_decision.alias("latest"))
        .select(
            "txn_id",
            "latest.decision_id",
            (F.col("latest.decision") == REMOVE_ACTION).alias(IS_DELETED_COLUMN),
            tidy_label(category).alias("new_category"),
            spend_type.alias("new_spend_type"),
        )
    )


def get_corrected_rows(
    original_df: DataFrame, latest_decisions_df: DataFrame
) -> DataFrame:
    """Return only the rows that have a decision, either updated or flagged as ``is_deleted``."""
    return _apply_corrected_values(original_df.join(latest_decisions_df, "txn_id"))


def apply_decisions(
    original_df: DataFrame, latest_decisions_df: DataFrame
) -> DataFrame:
    """Apply fixes, drop removed rows and add the ``decision_id`` (null for rows without a decision)."""
    corrected_df = _apply_corrected_values(
        sparse_left_join(original_df, latest_decisions_df, "txn_id")
    )
    return corrected_df.filter(f"{IS_DELETED_COLUMN} IS NOT TRUE").drop(
        IS_DELETED_COLUMN
    )


def unused_decisions(decisions_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Return the distinct decisions that cannot be applied, with a ``reason``.

    The reason is invalid_decision if the action is neither a fix nor a removal, otherwise no_such_row.
    """
    known_ids_df = original_df.select("txn_id", F.lit(True).alias("is_known"))
    is_valid = F.coalesce(F.col("decision").isin(FIX, REMOVE_ACTION), F.lit(False))
    reason = F.when(~is_valid, "invalid_decision").when(
        F.isnull("is_known"), "no_such_row"
    )
    return (
        salted_join(
            decisions_df.distinct(), known_ids_df, ["txn_id"], "decision_id", "left"
        )
        .select(*decisions_df.columns, reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )


def _apply_corrected_values(joined_df: DataFrame) -> DataFrame:
    corrected_exprs = {
        name: F.coalesce(f"new_{name}", name) for name in ("category", "spend_type")
    }
    return joined_df.withColumns(corrected_exprs).drop("new_category", "new_spend_type")
