"""Currency, ratio and rounding expressions.

Amounts are summed as integer cents. Floating-point sums depend on task completion order,
whereas integer sums are exact and cheaper than decimal sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quitanda.functions import ColumnOrName, as_column

_INTEGRAL_DECIMAL_TYPE = "decimal(19,0)"


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount in reais to integer cents."""
    return F.rint(as_column(amount) * 100).cast("long")


def to_reais(cents: ColumnOrName) -> Column:
    """Convert cents to reais."""
    return as_column(cents) / 100


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum non-null values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_cents(amount: ColumnOrName) -> Column:
    """Sum amounts in reais and return the exact total in cents."""
    return sum_or_zero(to_cents(amount))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return an unrounded percentage, or null if the total is 0."""
    return F.try_divide(as_column(part) * 100.0, total)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int = 2
) -> Column:
    """Divide two integers with half-even rounding, returning null if the denominator is 0.

    Uses decimal division because doubles cannot represent ties such as 1.015 exactly.
    """
    return F.bround(_decimal_divide(numerator, denominator), digits).cast("double")


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return one integer as a percentage of another, rounded half-even to two decimal places."""
    return (F.bround(_decimal_divide(part, total), 4) * 100).cast("double")


def mean_amount(cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``cents / count`` in reais, rounded half-even to the nearest cent."""
    return to_reais(rounded_ratio(cents, count, digits=0))


def _decimal_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.try_divide(
        as_column(numerator).cast(_INTEGRAL_DECIMAL_TYPE),
        as_column(denominator).cast(_INTEGRAL_DECIMAL_TYPE),
    )
