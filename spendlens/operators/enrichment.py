"""Derived columns that analysis needs on every clean transaction."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.text import null_if_blank
from spendlens.operators.grouping import salted_join, with_rank
from spendlens.vocabulary import DEFAULT_SPEND_TYPES, UNCATEGORIZED, ALL_LEDGERS

# Maximum number of one-hot columns per table. Remaining categories go to additional tables.
TABLE_WIDTH = 1_000

_SATURDAY = 5


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.weekday(day) >= _SATURDAY


def with_date_features(transactions: DataFrame, names: bool = True) -> DataFrame:
    """Add date parts of ``txn_date``; Monday is day 0. ``names`` adds English month and day names."""
    features_df = transactions.withColumns(
        {
            "year": F.year("txn_date"),
            "month": F.month("txn_date"),
            "month_name": F.date_format(
                F.col("txn_date").cast("timestamp_ntz"), "MMMM"
            ),
            "day": F.dayofmonth("txn_date"),
            "day_of_week": F.weekday("txn_date"),
            "day_name": F.date_format(F.col("txn_date").cast("timestamp_ntz"), "EEEE"),
            "is_weekend": is_weekend("txn_date"),
        }
    )
    return features_df if names else features_df.drop("month_name", "day_name")


def default_spend_type(category: Column | str) -> Column:
    """Return the default spend type for a category, or null if it has none."""
    defaults = F.create_map(
        *[F.lit(text) for pair in DEFAULT_SPEND_TYPES.items() for text in pair]
    )
    return F.try_element_at(defaults, category)


def fill_spend_type(transactions: DataFrame) -> DataFrame:
    """Fill a missing, null or blank spend type from the category, falling back to Uncategorized.

    Existing values are left unchanged.
    """
    existing = (
        [null_if_blank(F.col("spend_type"))]
        if "spend_type" in transactions.columns
        else []
    )
    filled = F.coalesce(*existing, default_spend_type("category"), F.lit(UNCATEGORIZED))
    return transactions.withColumn("spend_type", filled)


def enrich(transactions: DataFrame) -> DataFrame:
    """Fill missing spend types and add date features."""
    return with_date_features(fill_spend_type(transactions))


def build_category_vocabulary(transactions: DataFrame) -> DataFrame:
    """Return each distinct ``category``, its 1-based code point rank (``place``) and the category count (``places``)."""
    return with_rank(
        transactions.select("category").distinct(),
        ALL_LEDGERS,
        ["category"],
        "place",
        size="places",
    )


def split_category_groups(vocabulary: DataFrame) -> Iterator[list[str]]:
    """Yield the categories in order, split into one or more groups that each fit in one table.

    Spark column names are case-insensitive, so categories that differ only in case go to different groups.
    """
    group = {}
    for row in vocabulary.orderBy("place").toLocalIterator():
        normalized_name = row.category.upper().casefold()
        if len(group) == TABLE_WIDTH or normalized_name in group:
            yield list(group.values())
            group = {}
        group[normalized_name] = row.category
    yield list(group.values())


def one_hot_category_columns(categories: Sequence[str]) -> list[Column]:
    """Return a one-hot column ``cat_<category>`` for each of ``categories``."""
    category = F.col("category")
    return [
        (category == value).cast("int").alias(f"cat_{value}") for value in categories
    ]


def with_category_flags(transactions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``cat_flags``, a one-hot array with one element per category in ``vocabulary``."""
    zeros = F.array_repeat(F.lit(0), (F.col("places") - 1).cast("int"))
    indexed_df = salted_join(transactions, vocabulary, ["category"], "txn_id")
    return indexed_df.withColumn(
        "cat_flags", F.array_insert(zeros, F.col("place").cast("int"), 1)
    ).drop("place", "places")


def one_hot_weekday_columns() -> list[Column]:
    """Return the one-hot columns ``dow_0`` (Monday) to ``dow_6`` (Sunday)."""
    weekday = F.weekday("txn_date")
    return [(weekday == day).cast("int").alias(f"dow_{day}") for day in range(7)]
