"""Reports for maintaining merchant rules: coverage, unclassified merchants and shadowed rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.numeric import sum_or_zero, sum_where
from spendlens.functions.parsing import parse_amount
from spendlens.functions.text import merchant_name
from spendlens.operators.classification import RuleList, classify, filter_unclassified
from spendlens.operators.grouping import top_n_per_group
from spendlens.operators.summaries import rank_by_total
from spendlens.vocabulary import ALL_LEDGERS

# A sketch of 2**14 hashes is exact below that cardinality and has a standard error of 0.8% above it.
SKETCH_BITS = 14


def summarize_by_category(classified_df: DataFrame) -> DataFrame:
    """Return the line count and total amount per category and spend type, ranked by total."""
    group_columns = ["category", "spend_type"]
    return (
        _with_parsed_amount(classified_df)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("line_count"),
            F.count("amount").alias("amount_count"),
            sum_or_zero("amount").alias("total_amount"),
        )
        .withColumn(
            "spend_rank", rank_by_total("total_amount", ALL_LEDGERS, group_columns)
        )
    )


def compute_rule_usage(lines_df: DataFrame, rules: RuleList) -> DataFrame:
    """Count the lines each rule matches and wins on priority, and find the rule that shadows it most often.

    A rule's ``status`` is unused if it matches nothing, shadowed if it never wins, and active otherwise.
    """
    description_counts_df = lines_df.groupBy("description").agg(
        F.count("*").alias("lines")
    )
    match_counts_df = (
        rules.all_matches(description_counts_df)
        .select("description", "lines", "priority")
        .distinct()
        .withColumn("winner", F.min("priority").over(Window.partitionBy("description")))
        .groupBy("priority", "winner")
        .agg(F.sum("lines").alias("lines"))
    )
    is_winner = F.col("winner") == F.col("priority")
    usage_df = match_counts_df.groupBy("priority").agg(
        F.sum("lines").alias("matched_lines"),
        sum_where(is_winner, "lines").alias("won_lines"),
        F.min_by(
            "winner", F.when(~is_winner, F.struct(-F.col("lines"), "winner"))
        ).alias("shadowed_by"),
    )
    status = (
        F.when(F.col("matched_lines") == 0, "unused")
        .when(F.col("won_lines") == 0, "shadowed")
        .otherwise("active")
    )
    count_columns = ["matched_lines", "won_lines"]
    return (
        rules.rules.join(usage_df, "priority", "left")
        .fillna(0, count_columns)
        .select(
            "priority",
            "category",
            *count_columns,
            status.alias("status"),
            "shadowed_by",
        )
    )


def reclassification_diff(
    lines_df: DataFrame, old_rules: RuleList, new_rules: RuleList
) -> DataFrame:
    """Aggregate the lines that two rule lists classify differently, grouped by old and new classification."""
    for prefix, rules in (("old", old_rules), ("new", new_rules)):
        lines_df = classify(lines_df, rules).withColumnsRenamed(
            {"category": f"{prefix}_category", "spend_type": f"{prefix}_spend_type"}
        )
    return (
        _with_parsed_amount(
            lines_df.filter(
                "old_category != new_category OR old_spend_type != new_spend_type"
            )
        )
        .groupBy("old_category", "old_spend_type", "new_category", "new_spend_type")
        .agg(*_coverage_aggregates())
    )


def top_unclassified_merchants(classified_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return the unclassified merchants with the most lines, which are the best candidates for new rules."""
    merchants_df = (
        _with_parsed_amount(filter_unclassified(classified_df))
        .withColumn("merchant", merchant_name(F.col("description")))
        .filter("merchant != ''")
        .groupBy("merchant")
        .agg(*_coverage_aggregates())
    )
    return top_n_per_group(
        merchants_df,
        ALL_LEDGERS,
        [F.desc("line_count"), "merchant"],
        limit,
        "merchant_rank",
    )


def approximate_coverage(classified_df: DataFrame) -> DataFrame:
    """Count lines and approximate distinct descriptions and ledgers per received month and category."""
    received_month = F.trunc(F.col("received_at").cast("date"), "month").alias(
        "received_month"
    )
    return classified_df.groupBy(received_month, "category").agg(
        F.count("*").alias("line_count"),
        _approx_count_distinct("description").alias("approx_descriptions"),
        _approx_count_distinct("ledger_id").alias("approx_ledgers"),
    )


def _with_parsed_amount(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("amount", parse_amount(F.col("amount")))


def _coverage_aggregates() -> list[Column]:
    return [
        F.count("*").alias("line_count"),
        F.count_distinct("ledger_id").alias("ledger_count"),
        sum_or_zero("amount").alias("total_amount"),
    ]


def _approx_count_distinct(column: str) -> Column:
    """Estimate the distinct count with a theta sketch.

    The sketch keeps the smallest hashes, so row order and duplicates do not affect the estimate.
    """
    return F.round(
        F.theta_sketch_estimate(F.theta_sketch_agg(column, SKETCH_BITS))
    ).cast("bigint")
