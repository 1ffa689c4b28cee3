"""Reporting jobs for households and advisers: forecasts, full and short reports, and text briefs.

Forecasting jobs store their model in ``<output_dir>/model``, unless ``options`` specifies another
location, and train a model only if none exists there.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.numeric import percentage, sum_where, cast_sums_to_double
from spendlens.operators import briefs, summaries
from spendlens.operators.anomalies import DEFAULT_THRESHOLD
from spendlens.operators.enrichment import is_weekend
from spendlens.plans.analysis import (
    COMMANDS,
    STEP_SCHEMA,
    Analysis,
    Options,
    execute,
    build_summary_sections,
)
from spendlens.plans.inputs import clean_with_row_counts, load_raw_ledger
from spendlens.sources.storage import resolve_output_folder, create_small_dataframe
from spendlens.vocabulary import AVOIDABLE, SPENDING_COLUMNS

log = logging.getLogger(__name__)


def prepare_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = Options(),
) -> DataFrame:
    """Train or load the forecast model, and return per-stage row counts and test error metrics."""
    output = resolve_output_folder(spark, output_dir, "prepare_analysis")
    analysis = Analysis(
        load_raw_ledger(spark, data_dir), output, options, columns=SPENDING_COLUMNS
    )
    row_counts = (
        analysis.transactions.count(),
        analysis.history.count(),
        analysis.model.train_rows,
    )
    return create_small_dataframe(
        spark,
        [(analysis.model.state, *row_counts, *analysis.errors.values())],
        "model_state string, transactions bigint, months bigint, train_rows bigint, "
        "test_rows bigint, mae double, rmse double",
    )


def forecast_next_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = Options(),
) -> DataFrame:
    """Write each ledger's next-month forecast, with a range of plus or minus the test error."""
    output = resolve_output_folder(spark, output_dir, "forecast_next_month")
    analysis = Analysis(
        load_raw_ledger(spark, data_dir), output, options, forecast_only=True
    )
    return output.write("forecast_next_month", analysis.forecasts)


def spending_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = Options(),
) -> DataFrame:
    """Write the six sections of the full report and return key metrics per ledger."""
    output = resolve_output_folder(spark, output_dir, "spending_report")
    sections = output.write_all(
        Analysis(load_raw_ledger(spark, data_dir), output, options).report_sections()
    )
    report = (
        sections["category_summary"]
        .filter("spend_rank = 1")
        .select("ledger_id", F.col("category").alias("top_category"))
    )
    top_avoidable_spend = F.sum("amount").alias("top_avoidable_spend")
    for metrics_df in (
        sections["inefficiency_score"],
        sections["monthly_trends"],
        sections["anomalies"]
        .groupBy("ledger_id")
        .agg(F.count("*").alias("anomaly_count")),
        sections["avoidable_transactions"]
        .groupBy("ledger_id")
        .agg(top_avoidable_spend),
        sections["forecast_next_month"].drop("base_month", "test_rows"),
    ):
        report = report.join(metrics_df, "ledger_id", "left")
    return cast_sums_to_double(report).fillna(
        0, ["anomaly_count", "top_avoidable_spend"]
    )


def analytics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seven sections of the short report and return key metrics and dropped row counts per ledger.

    No forecast model is required. If cleaning drops all of a ledger's rows, only its row counts are populated.
    """
    output = resolve_output_folder(spark, output_dir, "analytics_report")
    report, transactions = clean_with_row_counts(
        load_raw_ledger(spark, data_dir), output
    )
    sections = output.write_all(build_summary_sections(transactions))

    def select_top_ranked(section: str, column: str) -> DataFrame:
        return (
            sections[section]
            .filter("spend_rank = 1")
            .select("ledger_id", F.col(column).alias(f"top_{column}"))
        )

    is_weekend_txn = is_weekend("txn_date")
    for metrics_df in (
        sections["inefficiency_score"].drop("necessary_spend"),
        select_top_ranked("category_summary", "category"),
        select_top_ranked("spend_type_summary", "spend_type"),
        select_top_ranked("top_transactions", "txn_id"),
        transactions.groupBy("ledger_id").agg(
            sum_where(is_weekend_txn).alias("weekend_spend"),
            sum_where(is_weekend_txn & (F.col("spend_type") == AVOIDABLE)).alias(
                "weekend_avoidable_spend"
            ),
            percentage(sum_where(is_weekend_txn), F.sum("amount")).alias("weekend_pct"),
        ),
    ):
        report = report.join(metrics_df, "ledger_id", "left")
    return cast_sums_to_double(report)


def run_commands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    commands: Collection[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
    options: Options = Options(),
) -> DataFrame:
    """Prepare the ledger once, run the given commands on it and list the outputs written.

    If no commands are given, log the available ones without reading any data.
    """
    if not commands:
        log.warning(
            "usage: name any of these commands%s",
            "".join(f"\n  {name}: {help_text}" for name, help_text in COMMANDS.items()),
        )
        return create_small_dataframe(spark, [], STEP_SCHEMA)
    output = resolve_output_folder(spark, output_dir, "run_commands")
    return execute(
        commands, load_raw_ledger(spark, data_dir), output, options, threshold
    )


def retrain_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 3.0,
    options: Options = Options(),
) -> DataFrame:
    """Retrain, forecast, list the most extreme anomalies and write the full report, which includes milder ones."""
    return run_commands(
        spark,
        data_dir,
        output_dir,
        ["report", "anomalies", "predict", "retrain"],
        threshold,
        options,
    )


def insight_brief(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = Options(),
) -> DataFrame:
    """Generate a text summary per ledger with its category shares, inefficiency score and forecast range."""
    output = resolve_output_folder(spark, output_dir, "insight_brief")
    analysis = Analysis(
        load_raw_ledger(spark, data_dir), output, options, columns=SPENDING_COLUMNS
    )
    return briefs.write_briefs(
        summaries.category_summary(analysis.transactions),
        summaries.inefficiency_score(analysis.transactions),
        analysis.forecasts,
    )
