"""Streaming deduplication across micro-batches, with no limit on how late a duplicate can arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators import cleaning
from spendlens.operators.grouping import (
    apply_per_ledger,
    null_safe_join,
    prefilter_by_keys,
)
from spendlens.sources.batches import AppendTable
from spendlens.sources.storage import Folder, materialize
from spendlens.vocabulary import TRANSACTION_CONTENT


class SeenTransactions(AppendTable):
    """Append-only table of a stream's ``distinct_transactions``, each stored in the batch where it first appeared."""

    def __init__(self, folder: Folder, raw_df: DataFrame):
        super().__init__(folder, _select_valid_content(raw_df).schema)

    def add(self, batch_id: int, raw_df: DataFrame) -> DataFrame:
        """Append the transactions not seen in any previous batch and read them back."""
        prior_batches = self.batches(before=batch_id)
        if len(prior_batches) < batch_id:
            raise ValueError(
                f"{self.folder.path} lacks rows of earlier batches; start in a new output folder"
            )
        seen_df = (
            self.read_batches(prior_batches).drop("batch") if prior_batches else None
        )
        return self.append(batch_id, distinct_transactions(raw_df, seen_df))


def distinct_transactions(
    raw_df: DataFrame, seen_df: DataFrame | None = None
) -> DataFrame:
    """Return a batch's distinct valid, parsed rows without their IDs, excluding those in ``seen_df``.

    Normal-sized ledgers are co-located in partitions of bounded size, so large batches don't spill and
    per-ledger aggregations shuffle little data. Using streaming state would spread each ledger across
    all partitions. Large ledgers are deduplicated map-side first, so a hot key cannot overload one task.
    """
    distinct_df = apply_per_ledger(
        _select_valid_content(raw_df), lambda df: df.distinct(), sized_by=raw_df
    )
    if seen_df is None:
        return distinct_df
    distinct_df = materialize(distinct_df)
    return null_safe_join(
        distinct_df,
        _find_duplicate_candidates(seen_df, distinct_df),
        TRANSACTION_CONTENT,
        "left_anti",
    )


def get_first_arrivals(
    raw_df: DataFrame, seen_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate a batch's valid, parsed rows, keeping the earliest ``loaded_at``, then lowest ``txn_id``.

    ``seen_df`` is the stored output of previous batches. Duplicates of its rows are dropped, unless a
    late-arriving duplicate sorts before the stored row, in which case it is returned with ``replaces`` set.
    """
    earliest_df = apply_per_ledger(
        raw_df, lambda df: dedup_keep_earliest(_parse_valid_rows(df))
    )
    if seen_df is None:
        return earliest_df.withColumn("replaces", F.lit(False))
    earliest_df = materialize(earliest_df)
    existing_df = dedup_keep_earliest(_find_duplicate_candidates(seen_df, earliest_df))
    sort_key = F.struct("loaded_at", "txn_id")
    return (
        null_safe_join(
            earliest_df,
            existing_df.select(*TRANSACTION_CONTENT, sort_key.alias("held")),
            TRANSACTION_CONTENT,
            "left",
        )
        .filter(F.isnull("held") | (sort_key < F.col("held")))
        .select(*earliest_df.columns, F.isnotnull("held").alias("replaces"))
    )


def dedup_keep_earliest(df: DataFrame) -> DataFrame:
    """Deduplicate parsed rows by content, keeping the earliest ``loaded_at``, then lowest ``txn_id``."""
    earliest = F.min(F.struct("loaded_at", "txn_id")).alias("first")
    return (
        df.groupBy(*TRANSACTION_CONTENT)
        .agg(earliest)
        .select("first.*", *TRANSACTION_CONTENT)
    )


def _find_duplicate_candidates(seen_df: DataFrame, new_df: DataFrame) -> DataFrame:
    # Duplicates share a txn_date, so Parquet statistics can skip stored rows outside the batch's date range.
    return prefilter_by_keys(
        seen_df.filter(F.col("txn_date").between(*_date_range(new_df))),
        new_df,
        TRANSACTION_CONTENT,
    )


def _date_range(df: DataFrame) -> list[Column]:
    epoch_day = F.unix_date("txn_date")
    return [
        F.date_from_unix_date(F.lit(bound))
        for bound in df.agg(F.min(epoch_day), F.max(epoch_day)).first()
    ]


def _parse_valid_rows(raw_df: DataFrame) -> DataFrame:
    return cleaning.drop_invalid(cleaning.parse_fields(raw_df))


def _select_valid_content(raw_df: DataFrame) -> DataFrame:
    return _parse_valid_rows(raw_df).select(*TRANSACTION_CONTENT)
