"""Exact decimal ratios and means, rounded once, half away from zero.

Spark's integer division and ``avg`` return doubles or only 8 decimal places.
Rates and means here divide in decimal, with operand types narrow enough that
the quotient keeps at least 16 places, so one final rounding gives the digits
exact arithmetic would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT = "decimal(20,0)"   # operand type for row counts and day totals
MONEY = "decimal(22,2)"   # operand type for money totals
RATE_SUM = "decimal(24,4)"  # operand type for totals of 4-place rates


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator, denominator, places: int = 4, precision: int = 24,
                  numerator_type: str = COUNT, denominator_type: str = COUNT) -> Column:
    """numerator / denominator rounded to ``places``; NULL when the denominator is 0 or NULL."""
    n = _col(numerator).cast(numerator_type)
    d = _col(denominator).cast(denominator_type)
    return F.round(F.try_divide(n, d), places).cast(f"decimal({precision},{places})")


def rounded_mean(c, places: int = 4, precision: int = 24, value_type: str = COUNT) -> Column:
    """Aggregate: mean of the non-NULL values as an exact quotient, rounded once."""
    c = _col(c)
    return rounded_ratio(F.sum(c), F.count(c), places, precision,
                         numerator_type=value_type, denominator_type="decimal(12,0)")


def money_sum(c) -> Column:
    """Aggregate: sum of non-NULL values, 0 when there is none."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c), F.lit(0))
