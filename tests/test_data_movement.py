"""Tests that reports and forecasts shuffle and materialize only the transaction data they need."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from spendlens.operators import anomalies, grouping, monthly
from spendlens.plans import analysis, forecasting, reports
from spendlens.streaming import metrics
from tests.support import column, transactions


def capture_first_call_rows(module, function_name, job, spark, dataset):
    """Run a job until its first call to ``function_name`` and return the DataFrame passed to that call."""

    def capture_and_abort(df):
        raise InterruptedError(df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        InterruptedError
    ) as exc_info:
        patch.setattr(module, function_name, capture_and_abort)
        job(spark, dataset.path)
    return exc_info.value.args[0]


def test_typical_amounts_are_filtered_before_anomaly_scoring_join(spark, monkeypatch):
    join_inputs = []

    def spy_salted_join(df, *args):
        join_inputs.append(df)
        return grouping.salted_join(df, *args)

    monkeypatch.setattr(anomalies, "salted_join", spy_salted_join)
    amounts = [*range(10, 29), 500]
    txns_df = transactions(
        spark,
        *[
            {"ledger_id": scale, "amount": scale * n}
            for scale in (1, 100)
            for n in amounts
        ]
    )
    assert column(anomalies.find_anomalies(txns_df), "txn_id") == [20, 40]
    assert column(join_inputs[0], "txn_id") == [20, 40]


@pytest.mark.parametrize(
    ("buckets", "threshold", "ids"),
    [
        (2**20, 2.269, [7, 14, 21]),
        (2**20, -0.5, list(range(1, 22))),
        (2, 2.0, [7, 14, 21]),
    ],
)
def test_anomalies_are_found_despite_rounding_large_amounts_and_bucket_collisions(
    spark, monkeypatch, buckets, threshold, ids
):
    monkeypatch.setattr(grouping, "_FLOOR_BUCKETS", buckets)
    # The last amount in each seven-row ledger has a z-score of 2.2678, which rounds up to 2.27.
    amounts = {
        None: [10] * 6 + [5000],
        1: ["9007199254740993.01"] * 6 + ["9007199254740993.02"],
        2: [-900] * 6 + [-5],
        3: [7],
    }
    txns_df = transactions(
        spark,
        *[{"ledger_id": key, "amount": n} for key in amounts for n in amounts[key]]
    )
    assert column(anomalies.find_anomalies(txns_df, threshold), "txn_id") == ids


@pytest.mark.parametrize("job", [reports.insight_brief, reports.prepare_analysis])
def test_aggregate_only_jobs_prune_ids_and_descriptions_before_materializing(
    spark, odd_book, job
):
    materialized_df = capture_first_call_rows(
        analysis, "materialize", job, spark, odd_book
    )
    assert not {"txn_id", "description"} & set(materialized_df.columns)
    assert materialized_df.count() == len(odd_book.expected("clean_transactions"))


@pytest.mark.parametrize(
    "job",
    [
        forecasting.compare_models,
        forecasting.retrain_forecaster,
        forecasting.fit_forest,
        forecasting.forecast_error_by_outlier_month,
        forecasting.feature_importance,
        metrics.stream_forecast_refresh,
    ],
)
def test_training_jobs_aggregate_each_ledger_month_in_one_partition(
    spark, odd_book, settings, job
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    clean_df = capture_first_call_rows(
        monthly, "monthly_features", job, spark, odd_book
    )
    partitions_pdf = clean_df.select(
        "ledger_id", monthly.year_month(), F.spark_partition_id().alias("task")
    ).toPandas()
    assert partitions_pdf.task.nunique() > 1
    assert partitions_pdf.groupby(["ledger_id", "year_month"]).task.nunique().max() == 1


@pytest.mark.parametrize(
    "job",
    [
        partial(metrics.stream_forecast_refresh, max_depth=1),
        metrics.stream_monthly_features,
    ],
)
def test_streams_aggregate_each_ledger_month_in_one_partition_without_state_store(
    spark, odd_book, tmp_path, monkeypatch, job
):
    partition_assignments = []
    original_monthly_features = monthly.monthly_features

    def spy_monthly_features(df):
        if not df.isStreaming:
            partition_id = F.spark_partition_id().alias("task")
            partition_assignments.append(
                df.select("ledger_id", monthly.year_month(), partition_id).toPandas()
            )
        return original_monthly_features(df)

    monkeypatch.setattr(monthly, "monthly_features", spy_monthly_features)
    job(spark, odd_book.path, tmp_path)
    last_batch_pdf = partition_assignments[-1]
    assert len(last_batch_pdf) == len(odd_book.expected("clean_transactions"))
    assert last_batch_pdf.groupby(["ledger_id", "year_month"]).task.nunique().max() == 1
    assert not list(tmp_path.glob("checkpoints/*/state/*"))
