"""Optimizer barriers that prevent expensive expressions from being evaluated twice.

Predicate pushdown moves a filter below a projection by inlining the projected expressions into the
filter. This helps when the filter is selective, but doubles the work otherwise. Spark cannot push a
filter through a generator, so these helpers insert one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters read its result instead of recomputing it."""
    return F.explode(F.array(expr))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns without predicate pushdown. Use when most rows satisfy ``condition``."""
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")
