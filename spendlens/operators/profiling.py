"""Data profiling for ledgers: null counts, rows dropped by cleaning and amount distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.moments import moment_aggregates, sample_std
from spendlens.functions.numeric import average, sum_or_zero, sum_where
from spendlens.functions.text import null_if_missing
from spendlens.operators import cleaning
from spendlens.operators.grouping import apply_per_ledger, with_rank
from spendlens.vocabulary import EXPORT_FIELDS, PER_LEDGER, Keys

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def cleaning_audit(raw_df: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Count the raw rows and how many of them are invalid, duplicates or clean."""
    return cleaning.group_duplicates(raw_df).groupBy(*keys).agg(*cleaning.row_counts())


def null_profile(
    raw_df: DataFrame, columns: Sequence[str] = EXPORT_FIELDS
) -> DataFrame:
    """Count missing values per column in the raw, parsed and cleaned data, parsing each row only once."""
    missing_flags = {
        f"absent_{name}": F.isnull(null_if_missing(F.col(name))) for name in columns
    }

    def count_duplicates(df: DataFrame) -> DataFrame:
        return (
            cleaning.parse_fields(df.withColumns(missing_flags))
            .groupBy(*cleaning.get_dedup_columns(df))
            .agg(
                F.count("*").alias("copies"),
                *[F.count_if(flag).alias(flag) for flag in missing_flags],
            )
        )

    grouped_df = apply_per_ledger(raw_df, count_duplicates)
    is_valid = F.isnull(cleaning.invalid_reason())
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            sum_or_zero(f"absent_{name}").alias("raw_nulls"),
            sum_where(F.isnull(name), "copies").alias("parsed_nulls"),
            F.count_if(is_valid & F.isnull(name)).alias("clean_nulls"),
        )
        for name in columns
    ]
    return grouped_df.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def describe_amounts(transactions: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact, linearly interpolated quartiles.

    Quartiles are derived from ranks because Spark's exact ``percentile`` buffers a whole group in one task.
    """
    amounts_df = transactions.select(*keys, "amount", "txn_id")
    ranked_df = with_rank(
        amounts_df, keys, ["amount", "txn_id"], "place", size="group_rows"
    )
    stats_df = ranked_df.groupBy(*keys).agg(
        *moment_aggregates(F.col("amount")),
        F.min("amount").cast("double").alias("minimum"),
        *[
            _interpolate_quartile(quartile).alias(f"p{25 * quartile}")
            for quartile in (1, 2, 3)
        ],
        F.max("amount").cast("double").alias("maximum"),
    )
    return stats_df.select(
        *keys,
        F.coalesce("n", F.lit(0)).alias("amount_count"),
        average(F.col("total"), F.col("n")).alias("mean"),
        sample_std().alias("std"),
        *["minimum", "p25", "p50", "p75", "maximum"],
    )


def approximate_quantiles(
    transactions: DataFrame, keys: Keys, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quantiles from fixed-size sketches."""
    amount = F.col("amount").cast("double")
    quantiles = F.percentile_approx(
        amount, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return transactions.groupBy(*keys).agg(
        F.count("*").alias("amount_count"),
        F.min(amount).alias("minimum"),
        *[
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ],
        F.max(amount).alias("maximum"),
    )


def _interpolate_quartile(quartile: int) -> Column:
    """Linearly interpolate a quartile from the one or two nearest rows, with distances in quarters of a rank."""
    distance = F.abs(4 * (F.col("place") - 1) - quartile * (F.col("group_rows") - 1))
    return (
        F.sum(F.when(distance < 4, F.col("amount") * (4 - distance))).cast("double") / 4
    )
