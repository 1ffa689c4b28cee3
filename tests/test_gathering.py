"""Tests for partitioning by ledger: shuffle counts, bounded partitions, and identical results at any size threshold."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendlens.operators import anomalies, cleaning, grouping, statements
from spendlens.plans import analysis, cards, inputs, ledger, reports, upkeep
from spendlens.streaming import alerts
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_same_rows, get_executed_plan, read_output_table


@pytest.fixture
def one_large_ledger(monkeypatch, settings):
    """Leave only the largest edge-case ledger spread across partitions, and disable automatic broadcast joins."""
    row_counts = Counter(
        row["ledger_id"] for row in generate_edge_case_tables()["ledger_txns"]
    )
    monkeypatch.setattr(grouping, "MAX_GATHERED_ROWS", max(row_counts.values()) - 1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def repartitions_by_size_before_grouping(spark, dataset, job, monkeypatch):
    """Return whether the job repartitions its input, sized by row count, before any aggregation."""
    with monkeypatch.context() as patch:
        rows_per_task = inputs.load_raw_ledger(spark, dataset.path).count() // (
            2 * spark.sparkContext.defaultParallelism
        )
        patch.setattr(grouping, "ROWS_PER_TASK", rows_per_task)
        plan_nodes = re.findall(
            r"Aggregate|REPARTITION_BY_NUM", get_executed_plan(job(spark, dataset.path))
        )
    return plan_nodes[-1] == "REPARTITION_BY_NUM"


def test_colocates_small_ledgers_in_bounded_partitions_but_not_large_ledger(
    spark, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 1000)
    df = spark.range(90_000, numPartitions=20).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 1000) AS ledger_id"
    )
    result_pdf = grouping.apply_per_ledger(
        df, lambda subset_df: subset_df.withColumn("task", F.spark_partition_id())
    ).toPandas()
    assert sorted(result_pdf.id) == list(range(90_000))
    assert result_pdf.groupby("ledger_id").task.nunique().max() == 1
    assert result_pdf.groupby([result_pdf.ledger_id.isna(), "task"]).size().max() < 2000


def test_cleaning_partitioned_by_ledger_matches_reference(
    spark, odd_book, one_large_ledger
):
    cleaned_df = cleaning.clean(
        inputs.load_raw_ledger(spark, odd_book.path), gather=True
    )
    assert_same_rows(cleaned_df, odd_book.expected("clean_transactions"))


def test_report_and_higher_threshold_anomalies_share_one_detection_pass(
    spark, odd_book, tmp_path, monkeypatch
):
    captured_inputs = []

    def spy_find_anomalies(transactions, *threshold):
        captured_inputs.append(transactions)
        return anomalies.find_anomalies(transactions, *threshold)

    monkeypatch.setattr(analysis, "find_anomalies", spy_find_anomalies)
    reports.run_commands(
        spark,
        odd_book.path,
        tmp_path,
        ["report", "anomalies"],
        3.0,
        analysis.Options(max_depth=1),
    )
    assert len(captured_inputs) == 1
    assert_same_rows(
        read_output_table(spark, tmp_path / "anomalies" / "anomalies"),
        anomalies.find_anomalies(captured_inputs[0], 3.0),
    )


def test_dedup_overlaps_uses_one_shuffle_for_small_ledgers(spark, odd_book, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(
        statements.dedup_overlaps(inputs.load_statement_lines(spark, odd_book.path))
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_statement_merge_matches_reference_for_mixed_ledger_sizes(
    spark, odd_book, monkeypatch
):
    counts_df = (
        inputs.load_statement_lines(spark, odd_book.path).groupBy("ledger_id").count()
    )
    monkeypatch.setattr(
        grouping, "MAX_GATHERED_ROWS", counts_df.agg(F.max("count")).first()[0] - 1
    )
    for job in cards.dedup_statement_overlaps, upkeep.merge_statements_into_ledger:
        assert_same_rows(job(spark, odd_book.path), odd_book.expected(job.__name__))


def test_alert_stream_does_not_copy_rows_into_state_store(
    spark, odd_book, tmp_path, one_large_ledger
):
    alerts_df = alerts.stream_anomaly_alerts(spark, odd_book.path, tmp_path)
    assert_same_rows(alerts_df, odd_book.expected("stream_anomaly_alerts"))
    assert not (tmp_path / "checkpoints" / "alerts" / "state").exists()


def test_rejected_rows_uses_one_shuffle_for_small_ledgers(spark, odd_book, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(
        cleaning.rejected_rows(inputs.load_raw_ledger(spark, odd_book.path))
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_rejected_rows_matches_reference_for_mixed_ledger_sizes(
    spark, odd_book, one_large_ledger
):
    assert_same_rows(
        ledger.rejected_rows(spark, odd_book.path), odd_book.expected("rejected_rows")
    )


def test_merged_ledger_is_zstd_compressed(spark, odd_book, tmp_path):
    upkeep.merge_statements_into_ledger(spark, odd_book.path, tmp_path)
    footers = [
        pq.read_metadata(file)
        for file in (tmp_path / "merged_ledger").rglob("*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_null_profile_repartitions_before_aggregating_to_bound_memory(
    spark, odd_book, monkeypatch
):
    assert repartitions_by_size_before_grouping(
        spark, odd_book, ledger.null_profile, monkeypatch
    )


def test_null_profile_matches_reference_for_mixed_ledger_sizes(
    spark, odd_book, one_large_ledger
):
    assert_same_rows(
        ledger.null_profile(spark, odd_book.path), odd_book.expected("null_profile")
    )


def test_dedup_exact_repartitions_before_aggregating_to_bound_memory(
    spark, odd_book, monkeypatch
):
    assert repartitions_by_size_before_grouping(
        spark, odd_book, ledger.dedup_exact, monkeypatch
    )


def test_dedup_exact_matches_reference_for_mixed_ledger_sizes(
    spark, odd_book, one_large_ledger
):
    assert_same_rows(
        ledger.dedup_exact(spark, odd_book.path), odd_book.expected("dedup_exact")
    )
