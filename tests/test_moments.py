"""Tests that the standard deviation is the same double whether computed with bigints or high-precision decimals."""

import math
from decimal import Decimal

from pyspark.sql import functions as F

from spendlens.functions.moments import moment_aggregates, sample_std
from spendlens.sources.storage import create_small_dataframe
from tests.support import column


def exact_std(cents):
    n = len(cents)
    high, low = divmod(n * sum(value**2 for value in cents) - sum(cents) ** 2, 10**9)
    return math.sqrt((float(high) * 10**9 + low) / 100**2 / n / (n - 1))


def test_sample_std_is_exact_around_bigint_overflow_boundary(spark):
    limit = 10**9 - 1
    groups = [
        [1, 2],
        [-5, 7, 7],
        [limit, -limit],
        [limit, -limit, 3],
        [limit, -limit, limit, -limit],
        [limit] * 4,
        [limit, limit + 2],
    ]
    rows = [
        (group_id, Decimal(value) / 100)
        for group_id, cents in enumerate(groups)
        for value in cents
    ]
    amounts_df = create_small_dataframe(spark, rows, "number int, amount decimal(18,2)")
    moments_df = amounts_df.groupBy("number").agg(*moment_aggregates(F.col("amount")))
    assert column(
        moments_df.withColumn("std", sample_std()), "std", by="number"
    ) == list(map(exact_std, groups))
