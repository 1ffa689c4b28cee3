"""Detect transactions whose amount is unusually high for their category.

Group statistics are aggregated and joined back, as a window would put a whole category in one partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.moments import moment_aggregates, spread, z_score
from spendlens.functions.numeric import average
from spendlens.operators.grouping import (
    prefilter_by_group_threshold,
    salted_join,
    with_rank,
)
from spendlens.sources.storage import materialize
from spendlens.vocabulary import PER_LEDGER, Keys

DEFAULT_THRESHOLD = 2.0
ITERATIVE_THRESHOLD = 3.0

# Groups with at most this many distinct amounts run all their removal passes within a single task.
MAX_AMOUNTS_IN_TASK = 50_000


def category_zscores(transactions_df: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Add the category mean, the category sample standard deviation and each row's ``z_score``.

    A single-row category has standard deviation 1 and score 0. If all amounts in a larger category
    are equal, the score is null.
    """
    group_keys = [*keys, "category"]
    mean = average(F.col("total"), F.col("n"))
    stats_df = (
        transactions_df.groupBy(*group_keys)
        .agg(*moment_aggregates(F.col("amount")))
        .select(
            *group_keys, mean.alias("cat_mean"), spread(lone_std=1.0).alias("spread")
        )
    )
    return (
        salted_join(transactions_df, stats_df, group_keys, "txn_id")
        .withColumns(
            {"cat_std": F.col("spread.std"), "z_score": _amount_z_score("amount")}
        )
        .drop("spread")
    )


def find_anomalies(
    transactions_df: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    keys: Keys = PER_LEDGER,
) -> DataFrame:
    """Return the rows whose rounded ``z_score`` is strictly above ``threshold``, ranked in ``z_rank``."""
    group_keys = [*keys, "category"]
    stats_df = _groups_with_anomalies(transactions_df, group_keys, threshold)
    lower_bounds_df = stats_df.select(*group_keys, _floor(threshold).alias("floor"))
    anomalies_df = (
        salted_join(
            prefilter_by_group_threshold(
                transactions_df, lower_bounds_df, group_keys, "amount"
            ),
            stats_df,
            group_keys,
            "txn_id",
        )
        .filter(_exceeds_threshold(_amount_z_score("amount"), threshold))
        .select(*transactions_df.columns, _amount_z_score("amount").alias("z_score"))
    )
    return with_rank(anomalies_df, keys, [F.desc("z_score"), "txn_id"], "z_rank")


def peel_anomalies(
    transactions_df: DataFrame,
    threshold: float = ITERATIVE_THRESHOLD,
    keys: Keys = PER_LEDGER,
) -> DataFrame:
    """Iteratively remove each category's anomalies and rescore the remaining rows until none is found.

    One extreme amount inflates the standard deviation and masks smaller anomalies, which later
    passes detect. Returns the removed rows with the pass that removed them (``round_no``), and their
    score and group size (``group_rows``) in that pass.

    A pass only removes the highest amounts, so it is fully described by the ``highest`` remaining
    amount and the ``spread`` of the amounts up to it. Passes are computed from counts per distinct
    amount and joined to the transactions once, at the end.
    """
    group_keys = [*keys, "category"]
    transactions_df = materialize(transactions_df)
    counts = transactions_df.groupBy(*group_keys, "amount").agg(
        F.count("*").alias("copies")
    )
    active_df = _filter_active_group_counts(counts, group_keys, threshold)
    is_small = F.col("entries") <= MAX_AMOUNTS_IN_TASK
    passes_df = reduce(
        DataFrame.unionByName,
        _run_large_group_passes(active_df.filter(~is_small), group_keys, threshold),
        _run_small_group_passes(active_df.filter(is_small), group_keys, threshold),
    )
    return (
        salted_join(transactions_df, passes_df, group_keys, "txn_id")
        .filter(
            (F.col("amount") <= F.col("highest"))
            & _exceeds_threshold(_amount_z_score("amount"), threshold)
        )
        .withColumns(
            {"z_score": _amount_z_score("amount"), "group_rows": F.col("spread.n")}
        )
        .drop("highest", "spread")
    )


def _run_small_group_passes(
    counts: DataFrame, group_keys: Keys, threshold: float
) -> DataFrame:
    """Compute all passes in one descending scan. The highest amount a pass retains starts the next pass."""

    def is_anomaly(pass_start: Column, amount: Column) -> Column:
        return _exceeds_threshold(z_score(amount, pass_start["spread"]), threshold)

    def accumulate_pass_starts(acc: Column, candidate: Column) -> Column:
        current = F.element_at(acc, -1)
        starts_next_pass = is_anomaly(current, current["highest"]) & ~is_anomaly(
            current, candidate["highest"]
        )
        return F.when(starts_next_pass, F.array_append(acc, candidate)).otherwise(acc)

    cumulative_window = Window.partitionBy(*group_keys).orderBy("amount")
    cumulative_stats = F.collect_list(
        F.struct(F.col("amount").alias("highest"), spread().alias("spread"))
    )
    pass_starts = F.aggregate("levels", F.slice("levels", 1, 1), accumulate_pass_starts)
    return (
        counts.select(
            *group_keys,
            "amount",
            *moment_aggregates(F.col("amount"), F.col("copies"), cumulative_window),
        )
        .groupBy(*group_keys)
        .agg(F.sort_array(cumulative_stats, asc=False).alias("levels"))
        .select(*group_keys, F.posexplode(pass_starts).alias("index", "start"))
        .select(*group_keys, "start.*", (F.col("index") + 1).alias("round_no"))
        .filter(_exceeds_threshold(_amount_z_score("highest"), threshold))
    )


def _run_large_group_passes(
    counts: DataFrame, group_keys: Keys, threshold: float
) -> Iterator[DataFrame]:
    """Run each pass as a separate Spark job, dropping groups once they have no anomalies left."""
    for round_no in count(1):
        if counts.isEmpty():
            return
        yield counts.filter("amount = highest").select(
            *group_keys, "highest", "spread", F.lit(round_no).alias("round_no")
        )
        remaining_df = counts.filter(
            ~_exceeds_threshold(_amount_z_score("amount"), threshold)
        )
        counts = _filter_active_group_counts(
            remaining_df.select(*group_keys, "amount", "copies"), group_keys, threshold
        )


def _filter_active_group_counts(
    counts: DataFrame, group_keys: Keys, threshold: float
) -> DataFrame:
    stats_df = _groups_with_anomalies(counts, group_keys, threshold, F.col("copies"))
    return materialize(salted_join(counts, stats_df, group_keys, "amount"))


def _groups_with_anomalies(
    rows: DataFrame, group_keys: Keys, threshold: float, copies: Column | None = None
) -> DataFrame:
    """Return the ``spread`` and row count (``entries``) of groups whose ``highest`` amount is an anomaly."""
    max_and_count = [F.max("amount").alias("highest"), F.count("*").alias("entries")]
    return (
        rows.groupBy(*group_keys)
        .agg(*moment_aggregates(F.col("amount"), copies), *max_and_count)
        .select(*group_keys, "highest", "entries", spread().alias("spread"))
        .filter(_exceeds_threshold(_amount_z_score("highest"), threshold))
    )


def _amount_z_score(amount: str) -> Column:
    return z_score(F.col(amount), F.col("spread"))


def _floor(threshold: float) -> Column:
    """Return a lower bound on amounts scoring above ``threshold``, allowing for rounding and floating-point error."""
    mean = F.col("spread.total").cast("double") / F.col("spread.n")
    return mean - F.abs(mean) * 1e-9 + (threshold - 0.01) * F.col("spread.std")


def _exceeds_threshold(score: Column, threshold: float) -> Column:
    """Return whether the score exceeds the threshold. A null score gives false, not null.

    With a plain comparison, Spark would infer a not-null filter on the rows but not on their statistics.
    The two branches would then have different plans and could not reuse the cleaning shuffle.
    """
    return (score > threshold).eqNullSafe(True)
