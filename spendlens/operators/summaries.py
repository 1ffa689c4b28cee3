"""Spending summaries by category and spend type, and inefficiency scores for avoidable spending.

Every summary aggregates first, so the window functions for shares and ranks see only one row per label
in each ledger. Label cardinality across all ledgers is unbounded, so global ranks use a range-partitioned sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.numeric import average, percentage, sum_or_zero, sum_where
from spendlens.functions.text import strip
from spendlens.operators.enrichment import default_spend_type, is_weekend
from spendlens.operators.grouping import with_rank
from spendlens.operators.selection import (
    HIGH_AMOUNT_THRESHOLD,
    LARGE_AMOUNT_THRESHOLD,
    is_amount_above,
)
from spendlens.sources.storage import materialize
from spendlens.vocabulary import (
    AVOIDABLE,
    NECESSARY,
    PER_LEDGER,
    SPEND_TYPES,
    UNCATEGORIZED,
    ALL_LEDGERS,
    Keys,
)

# Percentages of avoidable spend above which the verdict is HIGH or MODERATE.
HIGH_INEFFICIENCY_THRESHOLD = 40
MODERATE_INEFFICIENCY_THRESHOLD = 20

_LABEL_COLUMNS = ("category", "spend_type")


def category_totals(transactions: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Return total spend, average spend and transaction count per category."""
    return transactions.groupBy(*keys, "category").agg(
        F.sum("amount").alias("total_spent"),
        average(F.sum("amount"), F.count("*")).alias("average_spent"),
        F.count("*").alias("transaction_count"),
    )


def category_summary(transactions: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Return total, average and share of spend per category and spend type, ranked by descending total."""
    return _rank_category_shares(
        _aggregate_spend(transactions, [*keys, *_LABEL_COLUMNS]), keys
    )


def overall_category_summary(transactions: DataFrame) -> DataFrame:
    """Return the ``category_summary`` across all ledgers, with the number of contributing ledgers per row."""
    totals = (
        _aggregate_spend(transactions, ["ledger_id", *_LABEL_COLUMNS])
        .groupBy(*_LABEL_COLUMNS)
        .agg(
            F.sum("total_spend").alias("total_spend"),
            F.sum("num_transactions").alias("num_transactions"),
            F.count("*").alias("ledger_count"),
        )
    )
    return _rank_category_shares(totals, ALL_LEDGERS)


def spend_type_summary(transactions: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Return total and share of spend per spend type, ranked by descending total."""
    shares = _with_pct_of_total(
        _aggregate_spend(transactions, [*keys, "spend_type"]), keys
    )
    return _with_spend_rank(shares, keys, ["spend_type"])


def weekend_summary(transactions: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Return weekend and weekday spend per spend type, with each row's share of total spend."""
    flagged = transactions.withColumn("is_weekend", is_weekend("txn_date"))
    return _with_pct_of_total(
        _aggregate_spend(flagged, [*keys, "is_weekend", "spend_type"]), keys
    )


def inefficiency_score(transactions: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Sum total, necessary and avoidable spend and apply ``with_inefficiency_score``. Supports streaming."""
    totals = transactions.groupBy(*keys).agg(
        sum_or_zero("amount").alias("total_spend"),
        sum_spend_by_type(NECESSARY).alias("necessary_spend"),
        sum_spend_by_type(AVOIDABLE).alias("avoidable_spend"),
    )
    return with_inefficiency_score(totals)


def add_up_scores(scores: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Merge partial ``inefficiency_score`` rows that cover disjoint transactions of the same ledger."""
    sums = [
        F.sum(name).alias(name)
        for name in ("total_spend", "necessary_spend", "avoidable_spend")
    ]
    return with_inefficiency_score(scores.groupBy(*keys).agg(*sums))


def with_inefficiency_score(totals: DataFrame) -> DataFrame:
    """Add ``inefficiency_pct``, the avoidable share of spend, and a ``verdict`` based on its rounded value.

    Both are null when the total is zero or negative, so one such ledger does not fail the whole job.
    """
    total = F.col("total_spend")
    score = F.col("inefficiency_pct")
    verdict = (
        F.when(score > HIGH_INEFFICIENCY_THRESHOLD, "HIGH")
        .when(score > MODERATE_INEFFICIENCY_THRESHOLD, "MODERATE")
        .when(score.isNotNull(), "LOW")
    )
    avoidable_pct = F.when(total > 0, percentage(F.col("avoidable_spend"), total))
    return totals.withColumn("inefficiency_pct", avoidable_pct).withColumn(
        "verdict", verdict
    )


def spend_type_conflicts(transactions: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Summarize transactions whose spend type is unrecognised or overrides their category's default."""
    provided_type = F.col("spend_type")
    default_type = default_spend_type("category")
    is_unknown = ~provided_type.isin(*SPEND_TYPES)
    return (
        transactions.filter(
            F.when(is_unknown, strip(provided_type) != "").otherwise(
                provided_type != default_type
            )
        )
        .groupBy(*keys, *_LABEL_COLUMNS)
        .agg(
            F.coalesce(default_type, F.lit(UNCATEGORIZED)).alias("default_type"),
            F.when(is_unknown, "unknown_type").otherwise("override").alias("issue"),
            F.count("*").alias("num_transactions"),
            F.sum("amount").alias("total_spend"),
        )
    )


def build_overview(transactions: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Return total spend and counts of rows, categories, food rows and high and large amounts per ledger."""
    return transactions.groupBy(*keys).agg(
        F.count("*").alias("transaction_count"),
        F.sum("amount").alias("total_spent"),
        F.count_distinct("category").alias("category_count"),
        F.count_if(F.col("category") == "Food").alias("food_count"),
        F.count_if(is_amount_above(HIGH_AMOUNT_THRESHOLD)).alias(
            f"over_{HIGH_AMOUNT_THRESHOLD}_count"
        ),
        F.count_if(is_amount_above(LARGE_AMOUNT_THRESHOLD)).alias("large_count"),
    )


def sum_spend_by_type(spend_type: str) -> Column:
    """Sum the amounts whose spend type exactly matches ``spend_type``, or return 0 if there are none."""
    return sum_where(F.col("spend_type") == spend_type)


def rank_by_total(total_col: str, keys: Keys, label_cols: Keys) -> Column:
    """Rank a small set of summary rows from 1 by descending ``total_col``, breaking ties by ``label_cols``."""
    window = Window.partitionBy(*keys).orderBy(F.desc(total_col), *label_cols)
    return F.row_number().over(window).cast("bigint")


def _with_spend_rank(totals: DataFrame, keys: Keys, label_cols: Keys) -> DataFrame:
    if not keys:
        return with_rank(
            totals, keys, [F.desc("total_spend"), *label_cols], "spend_rank"
        )
    return totals.withColumn(
        "spend_rank", rank_by_total("total_spend", keys, label_cols)
    )


def _aggregate_spend(transactions: DataFrame, group_cols: Keys) -> DataFrame:
    return transactions.groupBy(*group_cols).agg(
        F.sum("amount").alias("total_spend"), F.count("*").alias("num_transactions")
    )


def _with_pct_of_total(totals: DataFrame, keys: Keys) -> DataFrame:
    if keys:
        grand_total = F.sum("total_spend").over(Window.partitionBy(*keys))
    else:
        totals = materialize(totals)
        grand_total = totals.agg(F.sum("total_spend")).scalar()
    return (
        totals.withColumn("all_spend", grand_total)
        .withColumn(
            "pct_of_total", percentage(F.col("total_spend"), F.col("all_spend"))
        )
        .drop("all_spend")
    )


def _rank_category_shares(totals: DataFrame, keys: Keys) -> DataFrame:
    leading_cols = [*keys, *_LABEL_COLUMNS, "total_spend"]
    shares = _with_pct_of_total(totals, keys).select(
        *leading_cols,
        average(F.col("total_spend"), F.col("num_transactions")).alias("avg_spend"),
        *totals.drop(*leading_cols).columns,
        "pct_of_total",
    )
    return _with_spend_rank(shares, keys, _LABEL_COLUMNS)
