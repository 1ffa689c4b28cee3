"""Incrementally updated per-ledger metrics. There is no watermark, so late data can update any month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spendlens.models.evaluation import predict_next_month
from spendlens.models.forest import ModelStore, fit_forest
from spendlens.operators import enrichment, features, monthly, summaries
from spendlens.plans.inputs import load_monthly_history
from spendlens.sources.batches import KeyedTable
from spendlens.sources.storage import Folder, materialize, resolve_output_folder
from spendlens.sources.tables import stream_table
from spendlens.streaming.dedup import SeenTransactions
from spendlens.streaming.runner import TriggerOptions, build_update_writer, run
from spendlens.streaming.totals import RunningTotals
from spendlens.vocabulary import LEDGER_MONTH, PER_LEDGER

_FORECAST_SCHEMA = """
    ledger_id bigint, base_month date, forecast_month date, total_spend double,
    rolling_3m_spend double, predicted double
"""


def stream_monthly_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Incrementally update each ledger's monthly totals, revising past months when late data arrives."""
    output = resolve_output_folder(spark, output_dir, "stream_monthly_features")
    monthly_totals = RunningTotals(
        "current_months", LEDGER_MONTH, monthly.monthly_features, monthly.add_up_months
    )
    return monthly_totals.keep_current(
        _read_ledger_stream(spark, data_dir, pace), output, pace
    )


def stream_inefficiency_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Incrementally update each ledger's inefficiency score and verdict."""
    output = resolve_output_folder(spark, output_dir, "stream_inefficiency_score")
    scores = RunningTotals(
        "current_scores",
        PER_LEDGER,
        summaries.inefficiency_score,
        summaries.add_up_scores,
    )
    return scores.keep_current(_read_ledger_stream(spark, data_dir, pace), output, pace)


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
    train_before: datetime = datetime(2026, 1, 1),
    model_dir: str | None = None,
    max_depth: int | None = None,
) -> DataFrame:
    """Refresh each ledger's next-month forecast using a saved model, without retraining.

    If no saved model exists, one is first trained on the rows loaded before ``train_before``. Each
    micro-batch refreshes only the forecasts of ledgers with new rows.
    """
    output = resolve_output_folder(spark, output_dir, "stream_forecast_refresh")
    model_store = ModelStore(
        Folder(spark, model_dir) if model_dir else output / "model"
    )
    if not model_store.exists():
        dataset = features.forecast_dataset(
            load_monthly_history(spark, data_dir, train_before)
        )
        model_store.save(
            fit_forest(materialize(features.train_rows(dataset)), max_depth=max_depth)
        )
    model = model_store.load()

    raw_df = _read_ledger_stream(spark, data_dir, pace)
    seen_table = SeenTransactions(output / "forecast_rows", raw_df)
    monthly_table = KeyedTable(
        output / "forecast_months",
        LEDGER_MONTH,
        monthly.monthly_features(seen_table.read()).schema,
    )
    forecasts_table = KeyedTable(
        output / "current_forecasts", PER_LEDGER, _FORECAST_SCHEMA
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        new_txns_df = enrichment.fill_spend_type(seen_table.add(batch_id, batch_df))
        updated_months_df = monthly_table.accumulate(
            batch_id, monthly.monthly_features(new_txns_df), monthly.add_up_months
        )
        ledger_ids_df = updated_months_df.select("ledger_id").distinct()
        history_df = monthly.build_monthly_history(
            monthly_table.read(before=batch_id + 1, among=ledger_ids_df)
        )
        forecasts_table.upsert(batch_id, predict_next_month(model, history_df))

    run(output, pace, {"current_forecasts": build_update_writer(raw_df, process_batch)})
    return forecasts_table.read()


def _read_ledger_stream(
    spark: SparkSession, data_dir: str, pace: TriggerOptions
) -> DataFrame:
    return stream_table(spark, data_dir, "ledger_txns", pace.files_per_batch)
