"""Money arithmetic.

Amounts are summed as decimals, so totals never depend on partitioning. Sums stay decimal between
operators and are cast to double only for output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)

# Floating-point error is assumed to be smaller than the last retained decimal place by this factor.
_NOISE_FACTOR = 1e9


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_where(condition: Column, amount: str = "amount") -> Column:
    """Sum the amounts of rows matching ``condition``, returning 0 if there are none."""
    return sum_or_zero(F.when(condition, F.col(amount)))


def to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents, which a double represents exactly."""
    return (amount * 100).cast("double")


def average(total: Column, count: Column) -> Column:
    """Return the double nearest to ``total / count``, so equal quotients produce equal doubles."""
    return F.try_divide(to_cents(total), count * 100)


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round a double half-even, treating values within floating-point error of a tie as ties."""
    scale = 10.0**places
    denoised = F.rint(value * (scale * _NOISE_FACTOR)) / _NOISE_FACTOR
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(denoised) / scale + 0.0


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return the exact quotient of two decimals rounded half-even, or null if the denominator is 0.

    The remainder determines the rounding direction, since decimal division would cause double rounding.
    """
    scaled = numerator * 10**places
    remainder = F.try_mod(scaled, denominator)
    quotient = F.try_divide(scaled - remainder, denominator)
    midpoint_diff = F.abs(remainder) * 2 - F.abs(denominator)
    away_from_zero = (midpoint_diff > 0) | ((midpoint_diff == 0) & (quotient % 2 != 0))
    increment = F.when(
        away_from_zero, F.signum(numerator) * F.signum(denominator)
    ).otherwise(0.0)
    return (quotient.cast("double") + increment) / 10**places


def percentage(part: Column, total: Column, places: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded as in ``rounded_ratio``."""
    return rounded_ratio(part * 100, total, places)


def money_text(amount: Column) -> Column:
    """Format an amount as currency, e.g. ``$1,234.50`` or ``$-12.00``."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def cast_sums_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal sums to double for output. Individual amounts keep the ``MONEY`` type."""
    return df.withColumns(
        {
            field.name: F.col(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType) and field.dataType != MONEY
        }
    )
