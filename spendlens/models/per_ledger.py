"""Per-ledger forecasting models, each trained only on that ledger's history.

Spark groups the monthly rows by ledger and fits each group inside a task. A group has one row per
calendar month, so it stays small regardless of the ledger's transaction count.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.numeric import round_half_even
from spendlens.models import small_fits
from spendlens.models.evaluation import with_forecast_range
from spendlens.models.forest import SEED, NUM_TREES
from spendlens.operators.features import FEATURES, LABEL, holdout_month_count
from spendlens.operators.grouping import get_shuffle_partitions
from spendlens.operators.monthly import chronological_window
from spendlens.vocabulary import PER_LEDGER

# Pickle the fitting code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(small_fits)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COLUMNS = (*FEATURES, LABEL)

# Maps each ratio feature to its numerator and denominator columns.
_RATIO_FEATURES = {
    "avg_transaction": ("total_spend", "num_transactions"),
    "lag_avg_transaction": ("lag_total_spend", "lag_num_transactions"),
}


def linear_forecasts(history_df: DataFrame) -> DataFrame:
    """Fit an exact least-squares model per ledger and return its forecast and test error."""
    forecasts_df = _forecast_per_ledger(history_df, _as_fraction, _predict_linear)
    return forecasts_df.drop("min_label", "max_label")


def forest_forecasts(history_df: DataFrame) -> DataFrame:
    """Fit a random forest per ledger and return its forecast, test error and forecast range."""
    return with_forecast_range(
        _forecast_per_ledger(history_df, _as_double, _predict_forest)
    )


def _forecast_per_ledger(
    history_df: DataFrame,
    encode: Callable[[str], list[Column]],
    fit_predict: Callable[[np.ndarray, int], np.ndarray],
) -> DataFrame:
    """Use ``fit_predict`` to fit each ledger's training months and predict the later months.

    It receives a flat array of the encoded features and labels of the months with lag features, and
    the number of training months. The last month has no label yet; its prediction is the forecast.
    """
    month_struct = F.struct(
        "year_month",
        F.col(LABEL).cast("double").alias("label"),
        F.array(*[part for column in _COLUMNS for part in encode(column)]).alias(
            "values"
        ),
    )
    num_labelled = F.size("months") - 1
    num_train = F.col("train_rows")
    num_test = F.col("test_rows")
    # The data is small but CPU-heavy: an explicit partition count stops AQE from coalescing partitions.
    num_partitions = get_shuffle_partitions(history_df)
    ledgers_df = (
        history_df.withColumn(
            LABEL,
            F.lead("total_spend", default=0).over(chronological_window(PER_LEDGER)),
        )
        .where(F.isnotnull("lag_total_spend"))
        .groupBy("ledger_id")
        .agg(F.sort_array(F.collect_list(month_struct)).alias("months"))
        .withColumn("test_rows", holdout_month_count(num_labelled))
        .withColumn("train_rows", num_labelled - num_test)
        .where(num_train > 0)
        .repartition(num_partitions, F.xxhash64("ledger_id"))
    )

    @F.pandas_udf("array<double>")
    def predict_udf(values: pd.Series, train_rows: pd.Series) -> pd.Series:
        return pd.Series(
            [
                predictions.tolist()
                for predictions in map(fit_predict, values, train_rows)
            ]
        )

    train_labels = F.slice("months.label", 1, num_train.cast("int"))
    test_labels = F.slice(
        "months.label", (num_train + 1).cast("int"), num_test.cast("int")
    )
    abs_errors = F.transform(
        test_labels, lambda label, i: F.abs(label - F.get("predictions", i))
    )
    return ledgers_df.withColumn(
        "predictions", predict_udf(F.flatten("months.values"), num_train)
    ).select(
        "ledger_id",
        "train_rows",
        "test_rows",
        F.array_min(train_labels).alias("min_label"),
        F.array_max(train_labels).alias("max_label"),
        F.add_months(F.array_max("months.year_month"), 1).alias("forecast_month"),
        round_half_even(F.element_at("predictions", -1)).alias("predicted"),
        round_half_even(
            F.aggregate(abs_errors, F.lit(0.0), lambda acc, x: acc + x) / num_test
        ).alias("mae"),
    )


def _as_double(column: str) -> list[Column]:
    return [F.col(column).cast("double")]


def _as_fraction(column: str) -> list[Column]:
    """Encode a column's exact value as an integer numerator and denominator."""
    numerator, denominator = _RATIO_FEATURES.get(column, (column, None))
    parts = [F.col(numerator), F.col(denominator) if denominator else F.lit(1)]
    return [(part * 100).cast("decimal(38,0)") for part in parts]


def _predict_linear(values: np.ndarray, train_rows: int) -> np.ndarray:
    int_values = np.frompyfunc(int, 1, 1)(values)
    numerators = int_values[0::2]
    denominators = int_values[1::2]
    # Scaling all columns by one common denominator makes them integers and preserves the minimum-norm solution.
    scale = math.lcm(*set(denominators))
    splits = _split_train_predict(numerators * (scale // denominators), train_rows)
    return small_fits.exact_least_squares(*splits, scale)


def _predict_forest(values: np.ndarray, train_rows: int) -> np.ndarray:
    return small_fits.bagged_trees(
        *_split_train_predict(values, train_rows), NUM_TREES, SEED
    )


def _split_train_predict(
    values: np.ndarray, train_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the training features, the training labels and the features of the months to predict."""
    matrix = values.reshape(-1, len(_COLUMNS))
    return matrix[:train_rows, :-1], matrix[:train_rows, -1], matrix[train_rows:, :-1]
