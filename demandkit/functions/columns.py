"""Column expressions shared by every operator.

All helpers return Spark ``Column`` objects so that the work stays inside
Catalyst and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first sale dates: day and month with or without a leading zero, then a
# four-digit year.  Anything else (other layouts, empty strings, spaces) is null.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DAY_FIRST_FORMAT = "d/M/yyyy"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: str | Column) -> Column:
    """Parse ``dd/mm/yyyy`` or ``d/m/yyyy`` text; impossible dates become null."""
    c = col(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, DAY_FIRST_FORMAT))


def week_start(c: str | Column) -> Column:
    """Monday of the Monday-Sunday week holding the date."""
    return F.trunc(col(c), "week")


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def half_even(c: str | Column, digits: int) -> Column:
    """Round half to even, the rounding used by every published figure."""
    return F.bround(col(c), digits)


def ratio(num: str | Column, den: str | Column) -> Column:
    """Division that is null when the denominator is zero or null."""
    return F.try_divide(col(num), col(den))


def sum0(c: str | Column) -> Column:
    """Sum that skips nulls and gives 0.0 when every value is null."""
    return F.coalesce(F.sum(col(c)), F.lit(0.0))


def flag(pred: Column) -> Column:
    """A predicate that is false, never null, when an operand is null."""
    return F.coalesce(pred, F.lit(False))


def count_where(pred: Column) -> Column:
    return F.count_if(flag(pred))


def sum_where(pred: Column, value: str | Column) -> Column:
    return sum0(F.when(flag(pred), col(value)))


def weeks_between(later: str | Column, earlier: str | Column) -> Column:
    return (F.datediff(col(later), col(earlier)) / 7).cast("int")


def geometric_sum(phi: float, h: str | Column) -> Column:
    """Sum of phi**i for i = 1..h, in closed form."""
    return F.lit(phi) * (F.lit(1.0) - F.pow(F.lit(phi), col(h))) / F.lit(1.0 - phi)
