"""Monthly history per ledger, with one row per calendar month that has transactions.

Transactions are aggregated before any window function, so a window partition holds one ledger's
months and stays small regardless of transaction volume. "Previous" always means the previous
observed month: gaps are not filled.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendlens.functions.moments import (
    MOMENT_COLUMNS,
    moment_aggregates,
    spread,
    z_score,
)
from spendlens.functions.numeric import (
    average,
    to_cents,
    percentage,
    rounded_ratio,
    sum_where,
)
from spendlens.operators.enrichment import is_weekend
from spendlens.operators.grouping import null_safe_join
from spendlens.operators.summaries import sum_spend_by_type, with_inefficiency_score
from spendlens.sources.storage import materialize
from spendlens.vocabulary import AVOIDABLE, NECESSARY, PER_LEDGER, Keys

# The latest month is partial if its transaction count is below this fraction of the other months' median.
COMPLETE_MONTH_MIN_RATIO = 0.5

# A month is an outlier above this multiple of the median, or this many standard deviations above the mean.
OUTLIER_MEDIAN_MULTIPLIER = 1.5
OUTLIER_STDDEV_MULTIPLIER = 2

# Window size for the rolling mean and recent trend, and the relative change a trend must exceed.
ROLLING_WINDOW_MONTHS = 3
TREND_MARGIN = Decimal("0.10")

_LAG_COLUMNS = ("total_spend", "avg_transaction", "num_transactions")
_SPEND_COMPONENT_COLUMNS = ("avoidable_spend", "necessary_spend", "weekend_spend")

# Enough precision to distinguish a z-score above 2 from floating-point noise in a z-score of exactly 2.
_SCORE_DECIMAL_PLACES = 12


def chronological_window(keys: Keys) -> WindowSpec:
    """Return a window over each ledger's months in ascending order."""
    return Window.partitionBy(*keys).orderBy("year_month")


def year_month(day: str = "txn_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month").alias("year_month")


def monthly_features(transactions: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Aggregate transactions with filled spend types by month. Also supports streaming DataFrames."""
    totals_df = transactions.groupBy(*keys, year_month()).agg(
        F.sum("amount").alias("total_spend"),
        F.count("*").alias("num_transactions"),
        sum_spend_by_type(AVOIDABLE).alias("avoidable_spend"),
        sum_spend_by_type(NECESSARY).alias("necessary_spend"),
        sum_where(is_weekend("txn_date")).alias("weekend_spend"),
    )
    return _select_monthly_features(totals_df, keys)


def add_up_months(months: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Merge partial ``monthly_features`` aggregates that cover disjoint transactions of the same month."""
    sums = [
        F.sum(name).alias(name)
        for name in ("total_spend", "num_transactions", *_SPEND_COMPONENT_COLUMNS)
    ]
    return _select_monthly_features(
        months.groupBy(*keys, "year_month").agg(*sums), keys
    )


def partial_month_check(months: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Report whether the latest month's transaction count is low enough to indicate a truncated export."""
    return (
        _with_partial_month_flag(months, keys)
        .filter("is_latest")
        .select(
            *keys,
            F.col("year_month").alias("last_month"),
            F.col("num_transactions").alias("last_count"),
            "median_count",
            "is_partial",
        )
    )


def drop_partial_month(months: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Drop the latest month if it is partial, since it would look like a sudden fall in spending."""
    return (
        _with_partial_month_flag(months, keys)
        .filter("NOT is_partial")
        .select(*months.columns)
    )


def with_outlier_flags(months: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Flag high-spend outliers: ``is_outlier_month_std`` by z-score, ``is_outlier_month`` by the median."""
    total = F.col("total_spend")
    ledger_window = Window.partitionBy(*keys)
    is_z_score_outlier = (
        z_score(total, F.col("spread"), _SCORE_DECIMAL_PLACES)
        > OUTLIER_STDDEV_MULTIPLIER
    )
    median = F.median(to_cents(total)).over(ledger_window).alias("median_cents")
    return (
        months.select("*", *moment_aggregates(total, over=ledger_window), median)
        .withColumn("spread", spread())
        .withColumns(
            {
                "is_outlier_month_std": F.coalesce(is_z_score_outlier, F.lit(False)),
                "is_outlier_month": to_cents(total)
                > OUTLIER_MEDIAN_MULTIPLIER * F.col("median_cents"),
            }
        )
        .drop(*MOMENT_COLUMNS, "spread", "median_cents")
    )


def with_lags(months: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Add the previous month's total, average and count; null for the first month."""
    window = chronological_window(keys)
    return months.withColumns(
        {f"lag_{name}": F.lag(name).over(window) for name in _LAG_COLUMNS}
    )


def with_rolling_spend(months: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Add ``rolling_3m_spend``, the mean total over the current month and up to two preceding months."""
    rolling_window = chronological_window(keys).rowsBetween(
        1 - ROLLING_WINDOW_MONTHS, Window.currentRow
    )
    aggregates = {
        "recent_spend": F.sum("total_spend").over(rolling_window),
        "recent": F.count("*").over(rolling_window),
    }
    mean = rounded_ratio(F.col("recent_spend"), F.col("recent"))
    return (
        months.withColumns(aggregates)
        .withColumn("rolling_3m_spend", mean)
        .drop(*aggregates)
    )


def build_monthly_history(
    months: DataFrame, keys: Keys = PER_LEDGER, drop_partial: bool = True
) -> DataFrame:
    """Add outlier flags, lags and the rolling mean in a single shuffle, dropping a partial month by default."""
    if drop_partial:
        months = drop_partial_month(months, keys)
    return with_rolling_spend(with_lags(with_outlier_flags(months, keys), keys), keys)


def get_latest_month(history: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Return the latest month for each ledger."""
    return (
        history.withColumn("is_latest", _is_latest_month(keys))
        .filter("is_latest")
        .drop("is_latest")
    )


def monthly_trends(history: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Return the highest and lowest month (earliest on ties), recent trend, and mean and median spend."""
    total = F.col("total_spend")
    recency_rank = F.col("age")
    recency_window = Window.partitionBy(*keys).orderBy(F.desc("year_month"))
    stats_df = (
        history.withColumn("age", F.row_number().over(recency_window))
        .groupBy(*keys)
        .agg(
            F.min_by("year_month", F.struct(-total, "year_month")).alias("highest"),
            F.max(total).alias("highest_spend"),
            F.min_by("year_month", F.struct(total, "year_month")).alias("lowest"),
            F.min(total).alias("lowest_spend"),
            F.max(F.when(recency_rank == 1, total)).alias("latest"),
            F.max(F.when(recency_rank == 2, total)).alias("previous"),
            F.max_by(
                total,
                F.when(recency_rank.between(2, ROLLING_WINDOW_MONTHS), recency_rank),
            ).alias("start"),
            F.sum(total).alias("all_spend"),
            F.count("*").alias("months"),
            F.median(to_cents(total)).alias("median_cents"),
        )
    )
    latest = F.col("latest")
    previous = F.col("previous")
    baseline = F.col("start")
    trend = (
        F.when(latest > baseline * (1 + TREND_MARGIN), "INCREASING")
        .when(latest < baseline * (1 - TREND_MARGIN), "DECREASING")
        .otherwise("STABLE")
    )
    return stats_df.select(
        *keys,
        F.date_format("highest", "yyyy-MM").alias("highest_month"),
        "highest_spend",
        F.date_format("lowest", "yyyy-MM").alias("lowest_month"),
        "lowest_spend",
        trend.alias("recent_trend"),
        percentage(latest - previous, previous, places=1).alias("mom_change_pct"),
        rounded_ratio(F.col("all_spend"), F.col("months")).alias("avg_monthly_spend"),
        (F.rint("median_cents") / 100 + 0.0).alias("median_monthly_spend"),
    )


def monthly_inefficiency(history: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Return each month's inefficiency score and verdict, along with the previous month's."""
    window = chronological_window(keys)
    scored_df = with_inefficiency_score(
        history.select(*keys, "year_month", "total_spend", "avoidable_spend")
    )
    return scored_df.withColumns(
        {
            "previous_pct": F.lag("inefficiency_pct").over(window),
            "previous_verdict": F.lag("verdict").over(window),
        }
    )


def explain_outlier_months(
    transactions: DataFrame, keys: Keys = PER_LEDGER
) -> DataFrame:
    """For each outlier month, return the category furthest above its baseline and its largest transaction.

    The baseline (``usual_spend``) is the category's mean spend over all of the ledger's complete months.
    """
    month_keys = [*keys, "year_month"]
    top_transaction = F.min(
        F.struct((-F.col("amount")).alias("order"), "txn_id", "amount")
    )
    category_totals_df = materialize(
        transactions.groupBy(*keys, year_month(), "category").agg(
            F.sum("amount").alias("category_spend"),
            F.count("*").alias("rows"),
            top_transaction.alias("top"),
        )
    )
    monthly_totals_df = category_totals_df.groupBy(*month_keys).agg(
        F.sum("category_spend").alias("total_spend"),
        F.sum("rows").alias("num_transactions"),
    )
    months = with_outlier_flags(
        drop_partial_month(monthly_totals_df, keys), keys
    ).withColumn("months", F.count("*").over(Window.partitionBy(*keys)))
    overall_category_spend = F.sum("category_spend").over(
        Window.partitionBy(*keys, "category")
    )
    excess = F.col("category_spend") * F.col("months") - F.col("all_spend")
    excess_window = Window.partitionBy(*month_keys).orderBy(excess.desc(), "category")
    return (
        null_safe_join(category_totals_df, months, month_keys)
        .withColumn("all_spend", overall_category_spend)
        .filter("is_outlier_month")
        .withColumn("place", F.row_number().over(excess_window))
        .filter("place = 1")
        .select(
            *month_keys,
            "total_spend",
            "category",
            "category_spend",
            average(F.col("all_spend"), F.col("months")).alias("usual_spend"),
            F.col("top.txn_id").alias("top_txn_id"),
            F.col("top.amount").alias("top_amount"),
        )
    )


def _select_monthly_features(totals_df: DataFrame, keys: Keys) -> DataFrame:
    return totals_df.select(
        *keys,
        "year_month",
        "total_spend",
        average(F.col("total_spend"), F.col("num_transactions")).alias(
            "avg_transaction"
        ),
        "num_transactions",
        *_SPEND_COMPONENT_COLUMNS,
        F.month("year_month").alias("month"),
    )


def _is_latest_month(keys: Keys) -> Column:
    return F.isnull(F.lead("year_month").over(chronological_window(keys)))


def _with_partial_month_flag(months: DataFrame, keys: Keys) -> DataFrame:
    txn_count = F.col("num_transactions")
    is_latest = F.col("is_latest")
    prior_median_count = F.median(F.when(~is_latest, txn_count)).over(
        Window.partitionBy(*keys)
    )
    is_below_threshold = F.coalesce(
        txn_count < COMPLETE_MONTH_MIN_RATIO * F.col("median_count"), F.lit(False)
    )
    return (
        months.withColumn("is_latest", _is_latest_month(keys))
        .withColumn("median_count", prior_median_count)
        .withColumn("is_partial", is_latest & is_below_threshold)
    )
