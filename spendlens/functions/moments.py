"""Mean, standard deviation and z-score computed from mergeable, order-independent sums.

The sums are exact decimals, so identical amounts have a standard deviation of exactly 0, scores do
not depend on partitioning, and per-batch moments add up to the moments of the full dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from spendlens.functions.numeric import round_half_even

# A large amount squared and multiplied by a count overflows 38 digits. To avoid this, each amount in
# cents is split into ``high * _BASE + low`` and the three terms of its square are summed separately.
MOMENT_COLUMNS = (
    "n",
    "total",
    "highs",
    "high_squares",
    "cross_products",
    "low_squares",
)

_BASE = 10**9
_INTEGER_DECIMAL = "decimal(38,0)"

# Safely below the maximum bigint value.
_BIGINT_BOUND = 9e18


def moment_aggregates(
    amount: Column, weight: Column | None = None, over: WindowSpec | None = None
) -> list[Column]:
    """Build the ``MOMENT_COLUMNS`` aggregates, counting each row ``weight`` times, optionally ``over`` a window."""
    high = (amount.cast("double") / (_BASE // 100)).cast("bigint")
    low = (amount * 100 - high.cast("decimal(19,0)") * _BASE).cast("bigint")
    high_dec = high.cast(_INTEGER_DECIMAL)
    terms = [
        F.lit(1),
        amount,
        high_dec,
        high_dec * high,
        high_dec * low,
        (low * low).cast(_INTEGER_DECIMAL),
    ]
    sums = [F.sum(term if weight is None else term * weight) for term in terms]
    if over is not None:
        sums = [total.over(over) for total in sums]
    return [total.alias(name) for total, name in zip(sums, MOMENT_COLUMNS)]


def sample_std() -> Column:
    """Compute the sample standard deviation from ``MOMENT_COLUMNS``, or null for a single row.

    The variance numerator is computed exactly as three base-``_BASE`` digits. All are non-negative after
    carrying, so combining them into a double avoids catastrophic cancellation. Typical amounts use a fast
    path that produces the same digits with bigints, which are much faster than high-precision decimals.
    """
    n, total, highs, high_squares, cross_products, low_squares = map(
        F.col, MOMENT_COLUMNS
    )
    lows = (total * 100).cast(_INTEGER_DECIMAL) - highs * _BASE
    carry, low_digit = _divmod_base(n * low_squares - lows * lows)
    carry, mid_digit = _divmod_base(2 * (n * cross_products - highs * lows) + carry)
    high_digit = (n * high_squares - highs * highs + carry).cast("double")
    decimal_result = (high_digit * _BASE + mid_digit) * _BASE + low_digit

    count = n.cast("bigint")
    cents = (total * 100).cast("bigint")
    exact_bigint = count * low_squares.cast("bigint") - cents * cents
    bigint_result = (
        F.call_function("div", exact_bigint, F.lit(_BASE)).cast("double") * _BASE
        + exact_bigint % _BASE
    )
    fits_bigint = (high_squares == 0) & (n * low_squares.cast("double") < _BIGINT_BOUND)
    variance_numerator = (
        F.when(fits_bigint, bigint_result).otherwise(decimal_result) / 100**2
    )
    return F.when(n > 1, F.sqrt(variance_numerator / n / (n - 1)))


def spread(lone_std: float | None = None) -> Column:
    """Build the stats struct for ``z_score`` from ``MOMENT_COLUMNS``. Single-row groups use ``lone_std``."""
    return F.struct(
        "n", "total", F.coalesce(sample_std(), F.lit(lone_std)).alias("std")
    )


def z_score(amount: Column, group_stats: Column, places: int = 2) -> Column:
    """Compute the rounded z-score against a ``spread`` struct, or null if its ``std`` is 0 or null."""
    n = group_stats["n"]
    scaled_deviation = (amount * n - group_stats["total"]).cast("double")
    return round_half_even(
        F.try_divide(scaled_deviation, n * group_stats["std"]), places
    )


def _divmod_base(number: Column) -> tuple[Column, Column]:
    remainder = F.pmod(number, F.lit(_BASE))
    return ((number - remainder) / _BASE).cast(_INTEGER_DECIMAL), remainder
