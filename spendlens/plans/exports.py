"""Jobs that analyse CSV exports directly, without a stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.numeric import cast_sums_to_double
from spendlens.models import evaluation
from spendlens.models.forest import ForestModel
from spendlens.models.linear import LinearModel
from spendlens.operators import features, monthly, summaries, uploads
from spendlens.plans.inputs import clean_with_row_counts, load_uploaded_files
from spendlens.sources.storage import (
    Folder,
    materialize,
    resolve_output_folder,
    create_small_dataframe,
)
from spendlens.vocabulary import LEDGER_MONTH, TRANSACTION_CONTENT

_ERROR_COLUMNS = {LinearModel.name: "linear_mae", ForestModel.name: "forest_mae"}


def analyze_csv_exports(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    drop_partial: bool = True,
    max_depth: int | None = None,
) -> DataFrame:
    """Write weekend summaries and monthly histories from CSV files and compare both forecast models.

    Reads from ``csv_dir`` if set, otherwise from the uploads. Records are deduplicated across each
    ledger's files. Returns row counts, monthly statistics and each model's MAE per ledger. Model
    training is skipped if the training set is empty.
    """
    output = resolve_output_folder(spark, output_dir, "analyze_csv_exports")
    files = materialize(load_uploaded_files(spark, data_dir, csv_dir))
    records = uploads.extract_raw_records(files).select(
        F.col("record_no").alias("txn_id"), *TRANSACTION_CONTENT
    )
    row_counts, transactions = clean_with_row_counts(records, output)
    history = materialize(
        monthly.build_monthly_history(
            monthly.monthly_features(transactions), drop_partial=drop_partial
        )
    )
    output.write_all(
        {
            "rejected_files": uploads.rejected_files(files),
            "weekend_summary": cast_sums_to_double(
                summaries.weekend_summary(transactions)
            ),
            "monthly_table": cast_sums_to_double(history),
        }
    )
    dataset = materialize(features.forecast_dataset(history))
    monthly_stats = history.groupBy("ledger_id").agg(
        F.count("*").alias("month_count"),
        F.count_if("is_outlier_month").alias("outlier_count"),
        F.sum("weekend_spend").cast("double").alias("weekend_spend"),
        F.max("year_month").alias("last_month"),
        F.max_by("rolling_3m_spend", "year_month").alias("rolling_3m_spend"),
    )
    test_counts = (
        features.filter_test_rows(dataset)
        .groupBy("ledger_id")
        .agg(F.count("*").alias("test_rows"))
    )
    ledgers = files.select("ledger_id").distinct()
    for metrics_df in (
        row_counts,
        monthly_stats,
        test_counts,
        _compare_models(dataset, output, max_depth),
    ):
        ledgers = ledgers.join(metrics_df, "ledger_id", "left")
    return ledgers.fillna(
        0,
        [
            *row_counts.columns,
            "month_count",
            "outlier_count",
            "weekend_spend",
            "test_rows",
        ],
    )


def analyze_complete_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analyse uploads known to be complete, keeping the latest month even if it looks partial."""
    return analyze_csv_exports(spark, data_dir, output_dir, drop_partial=False)


def _compare_models(
    dataset: DataFrame, output: Folder, max_depth: int | None
) -> DataFrame:
    """Write both models' predictions, report the best model and return each model's MAE per ledger."""
    train_df = features.train_rows(dataset)
    if train_df.isEmpty():
        output.report("model_comparison", {"best": None})
        return create_small_dataframe(
            output.spark, [], "ledger_id bigint, linear_mae double, forest_mae double"
        )
    models = evaluation.fit_linear_and_forest(train_df, max_depth)
    predictions = materialize(
        evaluation.score_models(models, features.filter_test_rows(dataset))
    )
    output.write(
        "predictions",
        predictions.select("model", *LEDGER_MONTH, *evaluation.outcome_columns()),
    )
    comparison_rows = evaluation.compare(models, predictions).collect()
    metrics = {row.model: {"mae": row.mae, "rmse": row.rmse} for row in comparison_rows}
    output.report(
        "model_comparison",
        {"best": next(row.model for row in comparison_rows if row.is_best), **metrics},
    )
    abs_error = F.abs(evaluation.residual())
    return predictions.groupBy("ledger_id").agg(
        *[
            F.avg(F.when(F.col("model") == model, abs_error)).alias(name)
            for model, name in _ERROR_COLUMNS.items()
        ]
    )
