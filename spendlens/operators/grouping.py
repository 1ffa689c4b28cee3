"""Skew-tolerant joins, ranks and running totals that scale even when one group has a third of all rows.

A window function processes each group in a single task. The library therefore uses windows only on
small groups, such as a ledger's months, and these operators on anything larger.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendlens.sources.storage import materialize
from spendlens.vocabulary import Keys

_PARTITION_ID_COLUMN = "_slice"
_POSITION_COLUMN = "_position"

# Hot keys are detected by sampling one row in this many and counting over at least this many hash buckets.
# The sample only affects partitioning; every row is still joined.
_SAMPLE_INTERVAL = 16
_MIN_BUCKETS = 4096

# Bitmap sizing for ``sparse_left_join``: keys per 64-bit word, and the maximum number of words.
_KEYS_PER_WORD = 4
_MAX_BITMAP_WORDS = 2**19

# Maximum number of thresholds that ``prefilter_by_group_threshold`` broadcasts. Must be a power of two.
_FLOOR_BUCKETS = 2**20

# Maximum size of a ledger that is co-located in one task, and the approximate cap on such rows per task.
MAX_GATHERED_ROWS = 20_000
ROWS_PER_TASK = 500_000

# For limits up to this threshold, Spark applies a per-group top-N inside each task before the shuffle.
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Keys, row_id: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left ``null_safe_join``, salting the hot keys of ``rows`` by ``row_id``.

    Keys are hashed into a fixed number of buckets, which bounds the broadcast size. A bucket with
    more than one task's share of the rows is salted, and its ``lookup_df`` rows are replicated per salt.
    Adaptive execution alone can miss this skew: it measures bytes, and repeated values compress well.
    """
    if _is_broadcastable(lookup_df):
        return null_safe_join(rows, lookup_df, keys, how)
    num_partitions = get_shuffle_partitions(rows)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(max(_MIN_BUCKETS, 16 * num_partitions)))
    row_fraction = F.col("count") / F.sum("count").over(Window.partitionBy())
    hot_buckets_df = (
        rows.filter(F.pmod(F.xxhash64(row_id), F.lit(_SAMPLE_INTERVAL)) == 0)
        .groupBy(bucket.alias("_bucket"))
        .count()
        .select("_bucket", F.ceil(4 * num_partitions * row_fraction).alias("_parts"))
        .filter("_parts > 1")
    )
    num_salts = F.coalesce("_parts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined_df = side.join(
            F.broadcast(hot_buckets_df), bucket == F.col("_bucket"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop(*hot_buckets_df.columns)

    salted_df = add_salt(rows, F.pmod(F.hash(row_id), num_salts))
    # Equal keys produce the same hash only if their data types match.
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def sparse_left_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join ``rows``, a materialized table that is read twice, to a lookup that matches few of them.

    If ``lookup_df`` is too large to broadcast, a bounded-size bitmap of its hashed keys is broadcast instead.
    Rows whose bit is not set cannot match and skip the shuffle.
    """
    lookup_df = materialize(lookup_df)
    # Equal keys produce the same hash only if their data types match.
    if (
        _is_broadcastable(lookup_df)
        or rows.schema[key].dataType != lookup_df.schema[key].dataType
    ):
        return rows.join(lookup_df, key, "left")
    word_index = F.pmod(
        F.xxhash64(key),
        F.lit(min(lookup_df.count() // _KEYS_PER_WORD + 1, _MAX_BITMAP_WORDS)),
    )
    bit_mask = F.expr(f"shiftleft(1L, int(shiftrightunsigned(xxhash64(`{key}`), 58)))")
    bitmap_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probe_df = rows.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    joined_df = (
        probe_df.filter(may_match).drop(*bitmap_df.columns).join(lookup_df, key, "left")
    )
    return joined_df.unionByName(
        probe_df.filter(~may_match).drop(*bitmap_df.columns), allowMissingColumns=True
    )


def prefilter_by_group_threshold(
    rows: DataFrame, thresholds_df: DataFrame, keys: Keys, column: str
) -> DataFrame:
    """Return a superset of the ``rows`` whose ``column`` is at least their group's ``floor``, without shuffling them.

    Groups are hashed into a fixed number of buckets, and each bucket's minimum threshold is broadcast. Hash
    collisions can cause false positives, never false negatives. ``keys`` must have the same types on both sides.
    """
    # The bucket and the comparison are non-nullable, so Spark pushes no null check into the plan of ``rows``.
    bucket = F.xxhash64(*keys).bitwiseAND(_FLOOR_BUCKETS - 1)
    meets_threshold = (F.col(column) >= F.col("_floor")).eqNullSafe(True)
    min_thresholds_df = thresholds_df.groupBy(bucket.alias("_floor_bucket")).agg(
        F.min("floor").alias("_floor")
    )
    return rows.join(
        F.broadcast(min_thresholds_df),
        (bucket == F.col("_floor_bucket")) & meets_threshold,
        "left_semi",
    )


def apply_per_ledger(
    rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    large_transform: Callable[[DataFrame], DataFrame] | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply a per-ledger ``transform``, repartitioning so that each small ledger is co-located in one task.

    All aggregations and windows within a ledger then share one shuffle, with bounded partition sizes. A ledger's
    rows are similar, so co-locating them also greatly improves compression, in that shuffle and downstream.
    Ledgers with more than ``MAX_GATHERED_ROWS`` rows stay distributed and use ``large_transform``, if given.

    Ledger sizes are counted eagerly. If ``rows`` is expensive to compute, pass its source as ``sized_by``.
    """
    large_transform = large_transform or transform
    if rows.isStreaming or "ledger_id" not in rows.columns:
        return large_transform(rows)
    ledger_hash = F.xxhash64("ledger_id")
    is_large = F.col("count") > MAX_GATHERED_ROWS
    sizes_df = (
        (rows if sized_by is None else sized_by)
        .groupBy(ledger_hash.alias("ledger"))
        .count()
    )
    total_rows, large_hashes = sizes_df.agg(
        F.sum("count"), F.collect_list(F.when(is_large, F.col("ledger")))
    ).first()
    small_ledgers_df = (
        rows.filter(~ledger_hash.isin(large_hashes)) if large_hashes else rows
    )
    num_partitions = math.ceil((total_rows or 0) / ROWS_PER_TASK)
    # Without an explicit partition count, adaptive execution can coalesce small partitions.
    partition_args = (
        [num_partitions]
        if num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else []
    )
    result_df = transform(small_ledgers_df.repartition(*partition_args, "ledger_id"))
    return (
        result_df.unionByName(
            large_transform(rows.filter(ledger_hash.isin(large_hashes)))
        )
        if large_hashes
        else result_df
    )


def anti_join_existing(
    new_df: DataFrame, existing_df: DataFrame, keys: Keys
) -> DataFrame:
    """Return the rows of ``new_df`` missing from the stored table ``existing_df``. Both must be unique on ``keys``.

    ``new_df`` is materialized to get its size. If it is small enough to broadcast, the existing table
    is only scanned, whereas a plain anti-join would shuffle all of it.
    """
    new_df = materialize(new_df)
    return null_safe_join(
        new_df, prefilter_by_keys(existing_df, new_df, keys), keys, "left_anti"
    )


def prefilter_by_keys(
    existing_df: DataFrame, new_df: DataFrame, keys: Keys
) -> DataFrame:
    """Semi-join ``existing_df`` to the materialized ``new_df`` if that is broadcastable; otherwise keep all rows."""
    return (
        null_safe_join(existing_df, new_df, keys, "left_semi")
        if _is_broadcastable(new_df)
        else existing_df
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``; for a stored table, this is the size of its files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def with_rank(
    rows: DataFrame,
    keys: Keys,
    order_by: Sequence[Column | str],
    name: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based rank within each group, sorted by ``order_by``, which must have no ties.

    A row's rank is its position in its partition plus the group's row count in preceding partitions.
    ``size`` names an optional extra column for the group's total row count.
    """
    sorted_df = _range_partition_and_sort(rows, keys, order_by)
    partition_stats_df = sorted_df.groupBy(*keys, _PARTITION_ID_COLUMN).agg(
        F.count("*").alias("_rows"), F.min(_POSITION_COLUMN).alias("_first")
    )
    preceding_count = F.coalesce(
        F.sum("_rows").over(_preceding_rows_window(keys, _PARTITION_ID_COLUMN)),
        F.lit(0),
    )
    size_columns = (
        {size: F.sum("_rows").over(Window.partitionBy(*keys))} if size else {}
    )
    offsets_df = partition_stats_df.withColumns(
        {"_shift": preceding_count + 1 - F.col("_first"), **size_columns}
    )
    rank = (F.col(_POSITION_COLUMN) + F.col("_shift")).alias(name)
    return null_safe_join(sorted_df, offsets_df, [*keys, _PARTITION_ID_COLUMN]).select(
        *rows.columns, rank, *size_columns
    )


def top_n_per_group(
    rows: DataFrame, keys: Keys, order_by: Sequence[Column | str], limit: int, name: str
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order_by``, with a 1-based rank in the column ``name``."""
    if limit <= int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        ranked_df = rows.withColumn(name, rank)
    else:
        ranked_df = with_rank(rows, keys, order_by, name)
    return ranked_df.filter(F.col(name) <= limit).withColumn(
        name, F.col(name).cast("bigint")
    )


def with_preceding_totals(
    rows: DataFrame,
    keys: Keys,
    order_by: Sequence[Column | str],
    totals: dict[str, str],
) -> DataFrame:
    """Add per-group running totals in ``order_by`` order, excluding the current row; null for the first row.

    ``totals`` maps each input column to the name of its running total column.
    """
    sorted_df = _range_partition_and_sort(rows, keys, order_by)
    partition_totals_df = sorted_df.groupBy(*keys, _PARTITION_ID_COLUMN).agg(
        *[F.try_sum(c).alias(c) for c in totals]
    )
    preceding_partitions = _preceding_rows_window(keys, _PARTITION_ID_COLUMN)
    preceding_rows = _preceding_rows_window(
        [*keys, _PARTITION_ID_COLUMN], _POSITION_COLUMN
    )
    offsets_df = partition_totals_df.select(
        *keys,
        _PARTITION_ID_COLUMN,
        *[
            F.try_sum(c).over(preceding_partitions).alias(alias)
            for c, alias in totals.items()
        ],
    )
    running_totals = {}
    for column, name in totals.items():
        local_total = F.try_sum(column).over(preceding_rows)
        running_totals[name] = F.coalesce(
            F.try_add(name, local_total), name, local_total
        )
    return (
        null_safe_join(sorted_df, offsets_df, [*keys, _PARTITION_ID_COLUMN])
        .withColumns(running_totals)
        .drop(_PARTITION_ID_COLUMN, _POSITION_COLUMN)
    )


def with_previous_value(
    rows: DataFrame, keys: Keys, column: str, name: str
) -> DataFrame:
    """Add ``name``, the group's previous value of ``column`` in ascending order. Values must be non-null and unique per group."""
    sorted_df = _range_partition_and_sort(rows, keys, [column])
    partition_max_df = sorted_df.groupBy(*keys, _PARTITION_ID_COLUMN).agg(
        F.max(column).alias(column)
    )
    previous_max = F.lag(column).over(
        Window.partitionBy(*keys).orderBy(_PARTITION_ID_COLUMN)
    )
    boundaries_df = partition_max_df.select(
        *keys, _PARTITION_ID_COLUMN, previous_max.alias(name)
    ).filter(F.isnotnull(name))
    local_lag = F.lag(column).over(
        Window.partitionBy(*keys, _PARTITION_ID_COLUMN).orderBy(column)
    )
    joined_df = null_safe_join(
        sorted_df, boundaries_df, [*keys, _PARTITION_ID_COLUMN], "left"
    )
    return joined_df.select(*rows.columns, F.coalesce(local_lag, name).alias(name))


def _is_broadcastable(side: DataFrame) -> bool:
    """Return whether the estimated size of this join side is within the auto-broadcast threshold."""
    return (
        estimate_size_bytes(side)
        <= side.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _range_partition_and_sort(
    rows: DataFrame, keys: Keys, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort all rows into range partitions of roughly equal size, so that a large group spans many of them.

    Spark picks the range boundaries by sampling. Materializing the result keeps them stable across reads.
    """
    sorted_df = rows.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    position_columns = {
        _PARTITION_ID_COLUMN: F.spark_partition_id(),
        _POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_columns))


def _preceding_rows_window(keys: Keys, order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
