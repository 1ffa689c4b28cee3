"""Tests for ranks, running totals and joins on skewed data, where one key holds a third of the rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlens.operators import anomalies, classification, grouping, selection
from spendlens.plans import exploration, inputs, ledger, months
from tests.support import assert_same_rows, column, get_executed_plan

NUM_ROWS = 30_000

# Simulate tables too large to broadcast, with AQE partition coalescing and skew join handling disabled.
LARGE_TABLE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


@pytest.fixture
def skewed(spark, settings):
    """Return transactions with one hot ledger (half its amounts tied), a null ledger ID and many small ledgers."""
    settings(LARGE_TABLE_CONF)
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id AS txn_id",
        "CASE WHEN id % 3 = 0 THEN 0 ELSE nullif(id % 1000, 7) END AS ledger_id",
        "'Food' AS category",
        "CAST(CASE WHEN id % 2 = 0 THEN 0 ELSE hash(id) % 100 END AS decimal(18,2)) AS amount",
    )


def get_max_rows_per_task(df):
    """Return the row count of the largest partition in the final stage."""
    return max(
        Counter(column(df.withColumn("task", F.spark_partition_id()), "task")).values()
    )


@pytest.mark.parametrize("keys", [["ledger_id"], []])
def test_ranks_match_window_function(skewed, keys):
    order_by = [F.desc("amount"), "txn_id"]
    window = Window.partitionBy(*keys)
    expected = skewed.withColumns(
        {
            "place": F.row_number().over(window.orderBy(*order_by)),
            "size": F.count("*").over(window),
        }
    )
    assert_same_rows(
        grouping.with_rank(skewed, keys, order_by, "place", size="size"), expected
    )


def test_ranking_splits_hot_key_across_tasks(skewed):
    ranked_df = grouping.with_rank(skewed, ["ledger_id"], ["amount", "txn_id"], "place")
    assert get_max_rows_per_task(ranked_df) < NUM_ROWS / 5


def test_running_totals_match_window_function(skewed):
    preceding_window = (
        Window.partitionBy("ledger_id")
        .orderBy("txn_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = grouping.with_preceding_totals(
        skewed, ["ledger_id"], ["txn_id"], {"amount": "spent"}
    )
    assert_same_rows(
        totals_df, skewed.withColumn("spent", F.sum("amount").over(preceding_window))
    )


def test_previous_value_matches_lag_and_splits_hot_key(skewed):
    previous = F.lag("txn_id").over(Window.partitionBy("ledger_id").orderBy("txn_id"))
    lagged_df = grouping.with_previous_value(
        skewed, ["ledger_id"], "txn_id", "previous"
    )
    assert_same_rows(lagged_df, skewed.withColumn("previous", previous))
    assert get_max_rows_per_task(lagged_df) < NUM_ROWS / 4


@pytest.mark.parametrize("limit", [3, 2000])
def test_top_transactions_are_exact_for_any_limit(skewed, limit):
    window = Window.partitionBy("ledger_id").orderBy(F.desc("amount"), "txn_id")
    ranked_df = skewed.withColumn("spend_rank", F.row_number().over(window))
    assert_same_rows(
        selection.top_transactions(skewed, limit),
        ranked_df.filter(f"spend_rank <= {limit}"),
    )


def test_top_transactions_applies_partial_limit_before_shuffle(skewed):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(selection.top_transactions(skewed)),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("first_ledger", [0, 1])
def test_salted_join_matches_unsalted_join(spark, skewed, how, first_ledger):
    lookup_df = spark.range(first_ledger, 500).selectExpr(
        "int(nullif(id, 7)) AS ledger_id", "id AS fact"
    )
    salted_df = grouping.salted_join(skewed, lookup_df, ["ledger_id"], "txn_id", how)
    assert_same_rows(
        salted_df, grouping.null_safe_join(skewed, lookup_df, ["ledger_id"], how)
    )
    assert get_max_rows_per_task(salted_df) < NUM_ROWS / 5


def test_sparse_join_matches_left_join_without_shuffling_most_rows(spark, skewed):
    left_df = skewed.withColumn("txn_id", F.expr("nullif(txn_id, 50)"))
    right_df = spark.range(1000).selectExpr(
        "nullif(id % 700 * 50, 100) AS txn_id", "id AS fact"
    )
    assert_same_rows(
        grouping.sparse_left_join(left_df, right_df, "txn_id"),
        left_df.join(right_df, "txn_id", "left"),
    )
    joined_df = grouping.sparse_left_join(
        left_df.withColumn("source", F.spark_partition_id()), right_df, "txn_id"
    )
    sources_by_partition = (
        joined_df.select("source", "fact")
        .rdd.map(lambda row: row.source)
        .glom()
        .collect()
    )
    assert (
        sum(
            len(source_ids)
            for source_ids in sources_by_partition
            if len(set(source_ids)) > 1
        )
        < NUM_ROWS / 5
    )


def test_statistics_join_splits_hot_key_across_tasks(skewed):
    assert get_max_rows_per_task(anomalies.category_zscores(skewed)) < NUM_ROWS / 5
    assert (
        get_max_rows_per_task(anomalies.category_zscores(skewed, keys=()))
        < NUM_ROWS / 5
    )


def test_anomaly_detection_scans_and_cleans_input_once(
    spark, odd_book, settings, monkeypatch
):
    settings(LARGE_TABLE_CONF)
    monkeypatch.setattr(anomalies, "with_rank", lambda df, *_: df)
    plan = get_executed_plan(
        anomalies.find_anomalies(inputs.load_filled_ledger(spark, odd_book.path))
    )
    assert plan.count("FileScan") == 1


def test_cleaning_uses_one_parse_one_shuffle_and_partial_aggregation(spark, odd_book):
    plan = get_executed_plan(inputs.clean_ledger(spark, odd_book.path))
    assert plan.count("Exchange") == plan.count("initcap") == 1
    assert "partial_min" in plan
    assert "loaded_at" not in plan and "Python" not in plan


def test_drop_invalid_parses_rows_once(spark, odd_book):
    assert (
        get_executed_plan(ledger.drop_invalid(spark, odd_book.path)).count("initcap")
        == 1
    )


def test_filter_is_applied_before_shuffle(spark, odd_book):
    plan = get_executed_plan(exploration.filter_amount(spark, odd_book.path))
    assert "> 100" in plan.partition("Exchange")[2]


def test_all_monthly_windows_share_one_shuffle(spark, odd_book):
    expected_shuffles = ["ledgers"]
    assert get_executed_plan(months.monthly_trends(spark, odd_book.path)).count(
        "Exchange"
    ) == len(expected_shuffles)


def test_shared_rule_list_needs_no_shuffle_or_python_udf(spark, sample_book):
    lines_df = inputs.load_statement_lines(spark, sample_book.path)
    rules = inputs.load_rule_list(spark, sample_book.path, "catalog_rules")
    plan = get_executed_plan(
        classification.filter_unclassified(classification.classify(lines_df, rules))
    )
    assert not re.search("Exchange|Join|Python", plan)
