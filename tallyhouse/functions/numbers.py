"""Exact arithmetic: amounts stay decimal and are rounded once, half away from zero."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import ColumnOrName, to_column

# Type for source values. The precision is low enough that sums and quotients keep a scale of 9.
EXACT_DECIMAL = "decimal(25,9)"
MONEY = "decimal(18,2)"
RATE = "decimal(18,6)"


def to_money(amount: ColumnOrName) -> Column:
    """Round to cents. On overflow, the result is null rather than failing the job."""
    return to_column(amount).try_cast(MONEY)


def or_zero(amount: ColumnOrName) -> Column:
    return F.coalesce(amount, F.lit(0))


def sum_or_zero(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `condition`, returning 0 if there are no values."""
    return or_zero(
        F.sum(amount if condition is None else F.when(condition, to_column(amount)))
    )


def sum_money(amount: ColumnOrName, condition: Column | None = None) -> Column:
    return to_money(sum_or_zero(amount, condition))


def decimal_multiply(factor: ColumnOrName, amount: ColumnOrName) -> Column:
    """Multiply an amount by a quantity or percentage, keeping a scale of 11 where Spark keeps 6."""
    return to_column(factor).try_cast(RATE) * to_column(amount).try_cast(
        "decimal(23,9)"
    )


def decimal_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as decimals with a scale of 13; null if the denominator is zero or null."""
    return F.try_divide(
        to_column(numerator).try_cast(EXACT_DECIMAL),
        to_column(denominator).try_cast(EXACT_DECIMAL),
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles without rounding; null if the denominator is zero or null."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 1
) -> Column:
    """Return a percentage, rounded as a decimal to avoid floating-point error on ties."""
    return (F.round(decimal_divide(numerator, denominator), scale + 2) * 100).cast(
        "double"
    )


def assign_tier(value: ColumnOrName, upper_bounds: Sequence[int]) -> Column:
    """Bucket a value into 1-based tiers by inclusive upper bound.

    Values above every bound get the next tier, and negative or null values the one after that.
    """
    value = to_column(value)
    tier_expr = F.when(value.isNull() | (value < 0), len(upper_bounds) + 2)
    for tier, bound in enumerate(upper_bounds, start=1):
        tier_expr = tier_expr.when(value <= bound, tier)
    return tier_expr.otherwise(len(upper_bounds) + 1)
