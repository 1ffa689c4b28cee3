"""Suggest categories, corrections and new rules from transactions that households have already labelled.

All suggestions are frequency-based, so each model is a lookup table applied by a join and has no size limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.numeric import round_half_even
from spendlens.functions.text import merchant_name, strip
from spendlens.operators.grouping import null_safe_join, salted_join, with_rank
from spendlens.sources.storage import materialize
from spendlens.vocabulary import AVOIDABLE, NECESSARY, UNCATEGORIZED, ALL_LEDGERS

# Minimum share of a merchant's rows that a category needs to count as its usual category.
DEFAULT_MIN_CONFIDENCE = 0.9

# Added to the confidence denominator so that tokens seen only once or twice score lower.
_CONFIDENCE_SMOOTHING = 2

# A word starts with a letter. It may contain hyphens and apostrophes, which vary between spellings.
_JOINER_PATTERN = "['-]"
_WORD_PATTERN = rf"(?U)\b\p{{L}}\w*+(?:{_JOINER_PATTERN}\w++)*+"

# A word is too generic to identify a merchant if it is below the minimum length, or if it precedes
# at least this many distinct words, as card processor prefixes do.
_MIN_NAME_LENGTH = 3
_PREFIX_FOLLOWER_THRESHOLD = 5


def filter_labelled_rows(transactions: DataFrame) -> DataFrame:
    """Return the rows usable for training: those with a non-empty description and category."""
    return transactions.filter("description != '' AND category != ''")


def suggest_categories(
    labelled: DataFrame, df: DataFrame, row_id: str = "txn_id"
) -> DataFrame:
    """Add ``suggested_category`` to ``df``, predicted from the description alone.

    A known description gets its most frequent category. Any other gets the category of its
    highest-confidence token (the merchant name or one of its words), falling back to the most
    frequent category overall. Matching ignores case and leading or trailing whitespace.
    """
    normalized_text = _normalize_description(F.col("description")).alias("text")
    counts = materialize(
        labelled.groupBy(normalized_text, "category").agg(F.count("*").alias("rows"))
    )
    fallback_category = _majority_vote(counts, [], "category").first().category
    if fallback_category is None:
        raise ValueError("no labelled rows to learn categories from")
    exact_matches = _majority_vote(counts, ["text"], "category").select(
        "text", F.col("category").alias("by_text")
    )

    merchant = merchant_name(F.col("text")).alias("name")
    df = materialize(df.select("*", normalized_text))
    descriptions = df.select("text").distinct().select("text", merchant)
    merchant_counts = counts.groupBy(merchant, "category").agg(
        F.sum("rows").alias("rows")
    )
    token_categories = _majority_vote(
        _explode_match_tokens(merchant_counts), ["clue"], "category"
    )
    token_matches = (
        salted_join(
            _explode_match_tokens(descriptions.select("name").distinct()),
            token_categories,
            ["clue"],
            "name",
        )
        .groupBy("name")
        .agg(
            F.min_by("category", F.struct(-F.col("confidence"), "category")).alias(
                "by_clue"
            )
        )
    )
    suggestions = (
        null_safe_join(
            salted_join(descriptions, token_matches, ["name"], "text", "left"),
            exact_matches,
            ["text"],
            "left",
        )
        .withColumn(
            "suggested_category",
            F.coalesce("by_text", "by_clue", F.lit(fallback_category)),
        )
        .select("text", "suggested_category")
    )
    return salted_join(df, suggestions, ["text"], row_id).drop("text")


def suggest_rules(
    unclassified: DataFrame, labelled: DataFrame, after_priority: int
) -> DataFrame:
    """Propose a rule per unrecognised merchant, numbered after ``after_priority`` by descending line count.

    Spellings are grouped by their first word after any card processor prefix, ignoring hyphens and
    apostrophes. The rule pattern matches every observed variant of that word.

    Category and spend type are the most frequent among labelled rows containing the word. ``confidence``
    is the smoothed share of those rows with that category. If there are none, the rule only flags the
    merchant for review.
    """
    spelling = F.lower(F.substring_index("description", "#", 1)).alias("spelling")
    spellings = materialize(
        unclassified.groupBy(spelling).agg(F.count("*").alias("lines"))
    )
    variant_pattern = F.concat(F.lit(r"\b"), "written", F.lit(r"\b"))
    merchants = materialize(
        _with_merchant_token(spellings)
        .groupBy("written", merchant_name(F.col("spelling")).alias("name"))
        .agg(F.sum("lines").alias("lines"))
        .groupBy(_remove_joiners(F.upper("written")).alias("word"))
        .agg(
            F.array_join(F.sort_array(F.collect_set(variant_pattern)), "|").alias(
                "rule_pattern"
            ),
            F.min_by("name", F.struct(-F.col("lines"), "name")).alias("merchant"),
            F.count("*").alias("spelling_count"),
            F.sum("lines").alias("line_count"),
        )
    )
    merchant = merchant_name(F.col("description")).alias("name")
    label_counts = materialize(
        labelled.groupBy(merchant, "category", "spend_type")
        .agg(F.count("*").alias("rows"))
        .withColumn("word", F.explode(_words()))
        .drop("name")
    )
    categories = _majority_vote(label_counts, ["word"], "category")
    classified_counts = label_counts.filter(
        F.col("spend_type").isin(NECESSARY, AVOIDABLE)
    )
    spend_types = _majority_vote(
        classified_counts, ["word", "category"], "spend_type"
    ).drop("confidence")
    proposals = null_safe_join(
        null_safe_join(merchants, categories, ["word"], "left"),
        spend_types,
        ["word", "category"],
        "left",
    )
    return with_rank(
        proposals, ALL_LEDGERS, [F.desc("line_count"), "word"], "place"
    ).select(
        (F.col("place") + after_priority).alias("priority"),
        "rule_pattern",
        F.coalesce("category", F.lit("Other")).alias("category"),
        F.coalesce("spend_type", F.lit(UNCATEGORIZED)).alias("spend_type"),
        "merchant",
        "spelling_count",
        "line_count",
        F.coalesce(round_half_even(F.col("confidence")), F.lit(0.0)).alias(
            "confidence"
        ),
    )


def find_miscategorized_rows(
    transactions: DataFrame, min_confidence: float = DEFAULT_MIN_CONFIDENCE
) -> DataFrame:
    """Return the rows whose category differs from their merchant's ``usual_category`` across all ledgers.

    A category is the usual one if its smoothed share of the merchant's labelled rows is at least
    ``min_confidence``. ``agreeing_ledgers`` counts the distinct ledgers that use it for that merchant.
    """
    with_merchant = transactions.withColumn(
        "merchant", merchant_name(F.col("description"))
    )
    with_merchant = materialize(with_merchant).filter("merchant != ''")
    label_counts = (
        filter_labelled_rows(with_merchant)
        .groupBy("merchant", F.col("category").alias("usual_category"))
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("ledger_id").alias("agreeing_ledgers"),
        )
    )
    share = F.col("rows") / (
        F.sum("rows").over(Window.partitionBy("merchant")) + _CONFIDENCE_SMOOTHING
    )
    usual_categories = (
        label_counts.withColumn("share", share)
        .filter(F.col("share") >= min_confidence)
        .drop("rows", "share")
    )
    return salted_join(with_merchant, usual_categories, ["merchant"], "txn_id").filter(
        "category != usual_category"
    )


def _normalize_description(description: Column) -> Column:
    return F.upper(F.lower(strip(description)))


def _remove_joiners(word: Column) -> Column:
    return F.regexp_replace(word, _JOINER_PATTERN, "")


def _words() -> Column:
    """Tokenize the ``name`` column into distinct words with hyphens and apostrophes removed."""
    raw_words = F.regexp_extract_all("name", F.lit(_WORD_PATTERN), 0)
    return F.array_distinct(F.transform(raw_words, _remove_joiners))


def _explode_match_tokens(merchants: DataFrame) -> DataFrame:
    return merchants.withColumn(
        "clue", F.explode(F.array_union(F.array("name"), _words()))
    )


def _majority_vote(counts: DataFrame, keys: list[str], label_col: str) -> DataFrame:
    """Return the label with the most ``rows`` per key and its ``confidence``, breaking ties alphabetically."""
    row_count = F.col("rows")
    return (
        counts.groupBy(*keys, label_col)
        .agg(F.sum(row_count).alias("rows"))
        .groupBy(*keys)
        .agg(
            F.min_by(label_col, F.struct(-row_count, label_col)).alias(label_col),
            (F.max(row_count) / (F.sum(row_count) + _CONFIDENCE_SMOOTHING)).alias(
                "confidence"
            ),
        )
    )


def _with_merchant_token(spellings: DataFrame) -> DataFrame:
    """Add the word that identifies the merchant as ``written``, dropping spellings that have none."""
    words = F.filter(
        F.regexp_extract_all("spelling", F.lit(_WORD_PATTERN), 0),
        lambda word: F.length(word) >= _MIN_NAME_LENGTH,
    )
    leading_words = spellings.withColumns(
        {"first": F.get(words, 0), "second": F.get(words, 1)}
    )
    follower_counts = leading_words.groupBy("first").agg(
        F.count_distinct("second").alias("followers")
    )
    word_after_prefix = F.when(
        F.col("followers") >= _PREFIX_FOLLOWER_THRESHOLD, F.col("second")
    )
    return (
        salted_join(leading_words, follower_counts, ["first"], "spelling")
        .withColumn("written", F.coalesce(word_after_prefix, "first"))
        .filter(F.isnotnull("written"))
    )
