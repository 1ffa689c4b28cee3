"""Ledger preprocessing shared by every report, forecast and command."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spendlens.functions.numeric import cast_sums_to_double
from spendlens.models import evaluation
from spendlens.models.forest import ForestModel, ModelStore
from spendlens.operators import (
    cleaning,
    enrichment,
    features,
    monthly,
    selection,
    summaries,
)
from spendlens.operators.anomalies import DEFAULT_THRESHOLD, find_anomalies
from spendlens.plans.inputs import report_row_counts
from spendlens.sources.storage import (
    Folder,
    materialize,
    run_concurrently,
    create_small_dataframe,
)
from spendlens.vocabulary import TYPED_LISTING_COLUMNS

# Listed in execution order, which is independent of the order requested.
COMMANDS = {
    "retrain": "fit and save the forecaster even if one is saved",
    "predict": "forecast every ledger's spending for the next month",
    "anomalies": "list transactions that are unusually high for their category",
    "report": "write the six sections of the full report",
    "summary": "write the short report with its weekend section, without a forecaster",
}

STEP_SCHEMA = "step_no int, command string, output_name string, row_count bigint"

# Maximum number of avoidable purchases that a report lists per ledger.
TOP_AVOIDABLE_LIMIT = 10


@dataclass(frozen=True)
class Options:
    """Forecast settings: the model directory (default ``<output>/model``), the maximum depth of newly
    trained trees, and whether to drop the latest month if it appears incomplete."""

    model_dir: str | None = None
    max_depth: int | None = None
    drop_partial: bool = True


class Analysis:
    """Lazily computed, cached datasets and forecast model for a raw ledger.

    Anomaly detection therefore trains no model, and a report after a forecast does not rescan the raw
    data. Forecasting needs only monthly totals, so ``forecast_only`` skips materializing the
    transactions. Rows dropped during cleaning are counted in the same pass and reported to ``output``.
    Jobs that list no individual transactions can pass fewer ``columns`` to materialize.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        output: Folder,
        options: Options,
        retrain: bool = False,
        forecast_only: bool = False,
        columns: Sequence[str] = TYPED_LISTING_COLUMNS,
    ):
        self._raw = raw_df
        self._output = output
        self._options = options
        self._retrain = retrain
        self._forecast_only = forecast_only
        self._columns = columns

    @cached_property
    def transactions(self) -> DataFrame:
        """The cleaned transactions, with missing spend types filled in."""
        return self._cleaned_into(lambda transactions: transactions)

    @cached_property
    def history(self) -> DataFrame:
        """Each ledger's complete months with outlier flags, lags and the rolling mean."""

        def aggregate_monthly(transactions: DataFrame) -> DataFrame:
            months = monthly.monthly_features(transactions)
            return monthly.build_monthly_history(
                months, drop_partial=self._options.drop_partial
            )

        return (
            self._cleaned_into(aggregate_monthly)
            if self._forecast_only
            else materialize(aggregate_monthly(self.transactions))
        )

    @cached_property
    def dataset(self) -> DataFrame:
        """The labelled monthly rows with a chronological train/test split."""
        return features.forecast_dataset(self.history)

    @cached_property
    def model(self) -> ForestModel:
        """The saved forest model, or a newly trained and saved one."""
        model_dir = self._options.model_dir
        train_df = features.train_rows(self.dataset)
        store = ModelStore(
            Folder(self._output.spark, model_dir)
            if model_dir
            else self._output / "model"
        )
        return store.load_or_train(
            train_df, self._retrain, max_depth=self._options.max_depth
        )

    @cached_property
    def errors(self) -> dict[str, float]:
        """The model's ``test_rows``, ``mae`` and ``rmse`` across all ledgers."""
        return evaluation.pool_error_metrics(self._errors_by_ledger)

    @cached_property
    def forecasts(self) -> DataFrame:
        """Each ledger's next-month forecast, with lower and upper bounds."""
        return evaluation.forecast_with_range(
            self.model, self.history, self._errors_by_ledger, self.errors["mae"]
        )

    @cached_property
    def anomalies(self) -> DataFrame:
        """The anomalies at the default z-score threshold."""
        return find_anomalies(self.transactions)

    def report_sections(self) -> dict[str, DataFrame]:
        """Return the six tables of the full report, keyed by name."""
        sections = {
            "category_summary": summaries.category_summary(self.transactions),
            "inefficiency_score": summaries.inefficiency_score(self.transactions),
            "monthly_trends": monthly.monthly_trends(self.history),
            "anomalies": self.anomalies,
            "avoidable_transactions": selection.avoidable_transactions(
                self.transactions, TOP_AVOIDABLE_LIMIT
            ),
            "forecast_next_month": self.forecasts,
        }
        return {
            name: cast_sums_to_double(section) for name, section in sections.items()
        }

    @cached_property
    def _errors_by_ledger(self) -> DataFrame:
        return materialize(
            evaluation.errors_by_ledger(
                self.model.predict(features.filter_test_rows(self.dataset))
            )
        )

    def _cleaned_into(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        observation = Observation()
        cleaned_df = enrichment.fill_spend_type(
            cleaning.clean(self._raw, counts=observation, gather=True)
        )
        result_df = materialize(transform(cleaned_df.select(*self._columns)))
        if result_df.isEmpty():
            # Spark drops observed metrics for a subplan that produces no rows, so recompute the counts.
            row_counts = (
                cleaning.group_duplicates(self._raw)
                .agg(*cleaning.row_counts())
                .first()
                .asDict()
            )
        else:
            row_counts = observation.get
        report_row_counts(self._output, row_counts)
        return result_df


def build_summary_sections(transactions: DataFrame) -> dict[str, DataFrame]:
    """Build the seven tables of the short report, which needs no forecast model."""
    builders = (
        summaries.category_summary,
        summaries.spend_type_summary,
        summaries.weekend_summary,
        summaries.inefficiency_score,
        selection.top_transactions,
        selection.avoidable_transactions,
        selection.savings_opportunities,
    )
    section_dfs = run_concurrently(
        transactions.sparkSession,
        *[partial(builder, transactions) for builder in builders],
    )
    return {
        builder.__name__: cast_sums_to_double(df)
        for builder, df in zip(builders, section_dfs)
    }


def execute(
    commands: Collection[str],
    raw_df: DataFrame,
    output: Folder,
    options: Options = Options(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Run any subset of ``COMMANDS`` and return one row per table written to ``<output>/<command>/<name>``.

    ``threshold`` applies to the anomalies command; a report always uses the default.
    """
    if unknown := sorted(set(commands) - set(COMMANDS)):
        raise ValueError(
            f"unknown commands {unknown}; choose from {', '.join(COMMANDS)}"
        )
    forecast_only = set(commands) <= {"retrain", "predict"}
    analysis = Analysis(raw_df, output, options, "retrain" in commands, forecast_only)
    if "retrain" in commands:
        output.report("errors", analysis.errors)

    def get_anomalies() -> DataFrame:
        if "report" in commands and threshold >= DEFAULT_THRESHOLD:
            # Reuse the report's anomalies: higher z-scores rank first, so filtering preserves the ranks.
            return analysis.anomalies.filter(F.col("z_score") > threshold)
        return find_anomalies(analysis.transactions, threshold)

    table_builders = {
        "predict": lambda: {"forecast_next_month": analysis.forecasts},
        "anomalies": lambda: {"anomalies": get_anomalies()},
        "report": analysis.report_sections,
        "summary": lambda: build_summary_sections(analysis.transactions),
    }
    steps = []
    for command, build_tables in table_builders.items():
        if command in commands:
            for name, written_df in (
                (output / command).write_all(build_tables()).items()
            ):
                steps.append((len(steps) + 1, command, name, written_df.count()))
    return create_small_dataframe(output.spark, steps, STEP_SCHEMA)
