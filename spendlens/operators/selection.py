"""Filter and rank individual transactions. Ties are always broken by the lowest ``txn_id``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.numeric import MONEY
from spendlens.operators.grouping import top_n_per_group, with_rank
from spendlens.vocabulary import AVOIDABLE, PER_LEDGER, Keys

HIGH_AMOUNT_THRESHOLD = 100
LARGE_AMOUNT_THRESHOLD = 200


def is_amount_above(limit: float | Decimal) -> Column:
    """Return whether the amount is strictly above ``limit``, compared as decimals."""
    return F.col("amount") > Decimal(str(limit))


def filter_category(transactions: DataFrame, category: str) -> DataFrame:
    """Return the transactions that exactly match ``category``."""
    return transactions.filter(F.col("category") == category)


def filter_amount(
    transactions: DataFrame, threshold: float = HIGH_AMOUNT_THRESHOLD
) -> DataFrame:
    """Return the transactions with an amount strictly above ``threshold``."""
    return transactions.filter(is_amount_above(threshold))


def flag_large(
    transactions: DataFrame, threshold: float = LARGE_AMOUNT_THRESHOLD
) -> DataFrame:
    """Add a non-null ``is_large`` flag for amounts strictly above ``threshold``."""
    return transactions.withColumn(
        "is_large", F.coalesce(is_amount_above(threshold), F.lit(False))
    )


def top_transactions(
    transactions: DataFrame, n: int = 5, keys: Keys = PER_LEDGER
) -> DataFrame:
    """Return the top ``n`` transactions by amount per group, ranked in ``spend_rank``."""
    return top_n_per_group(
        transactions, keys, _descending_order("amount"), n, "spend_rank"
    )


def avoidable_transactions(
    transactions: DataFrame, limit: int | None = None, keys: Keys = PER_LEDGER
) -> DataFrame:
    """Return avoidable transactions ranked by amount in ``spend_rank``, optionally only the top ``limit`` per group."""
    avoidable_df = transactions.filter(F.col("spend_type") == AVOIDABLE).drop(
        "spend_type"
    )
    if limit is not None:
        return top_transactions(avoidable_df, limit, keys)
    return with_rank(avoidable_df, keys, _descending_order("amount"), "spend_rank")


def savings_opportunities(
    transactions: DataFrame, keys: Keys = PER_LEDGER
) -> DataFrame:
    """Rank all transactions by potential savings: the amount if avoidable, otherwise zero."""
    savings = (
        F.when(F.col("spend_type") == AVOIDABLE, F.col("amount"))
        .otherwise(0)
        .cast(MONEY)
    )
    savings_df = transactions.withColumn("savings_opportunity", savings)
    return with_rank(
        savings_df, keys, _descending_order("savings_opportunity"), "savings_rank"
    )


def _descending_order(column: str) -> list[Column]:
    return [F.desc(column), F.asc("txn_id")]
