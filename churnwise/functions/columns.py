"""Column expressions shared by the warehouse models.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. They pin down three definitions where engines disagree:
calendar month differences, exact means of decimals and ratios rounded half
up from the exact quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(col_(c), "month")


def month_index(c: str | Column) -> Column:
    """Months since year 0: ``year*12 + month - 1``."""
    c = col_(c)
    return F.year(c) * 12 + F.month(c) - 1


def month_diff(start: str | Column, end: str | Column) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end`` (20 Jan to 1 Feb is 1)."""
    return month_index(end) - month_index(start)


def add_months_to_month(c: str | Column, n: str | Column | int) -> Column:
    """First day of the month ``n`` months after the month of ``c``."""
    n = F.lit(n) if isinstance(n, int) else col_(n)
    return F.add_months(month_start(c), n)


def exact_mean(c: str | Column) -> Column:
    """Aggregate mean of the non-NULL values as a double: exact sum, then one division.

    Spark's ``avg`` of a decimal keeps six places; dividing the exact sum once
    gives the same double on every engine that sums exactly.
    """
    c = col_(c)
    return F.sum(c).cast("double") / F.count(c)


def scaled_long(c: str | Column, scale: int) -> Column:
    """Unscaled integer of an exact decimal: 12.34 at scale 2 gives 1234."""
    return (col_(c) * F.lit(10**scale)).cast("long")


def long_div(a: Column, b: Column) -> Column:
    """Integer division of longs, truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def rounded_ratio(num: str | Column, den: str | Column, places: int, num_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a double; NULL if ``den`` is 0.

    ``num`` is an integer count or an exact decimal with ``num_scale`` places,
    ``den`` a non-negative integer count. The quotient is rounded in 64-bit
    integer arithmetic, so 29.00 / 200 gives 0.15 and no intermediate double
    or decimal rounding can move it.
    """
    n = scaled_long(num, num_scale) if num_scale else col_(num).cast("long")
    d = col_(den).cast("long")
    p = 10**places
    q = F.lit(10**num_scale).cast("long") * d
    # round(|n| * p / q) half up == (2*|n|*p + q) div (2*q); the sign is put back after.
    mag = long_div(F.lit(2 * p).cast("long") * F.abs(n) + q, F.lit(2).cast("long") * q)
    signed = F.when(n < 0, -mag).otherwise(mag)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(signed.cast("double") / F.lit(float(p)))


def round_half_up_decimal(c: str | Column, places: int, precision: int) -> Column:
    """Round an exact decimal half up to ``places`` and type it ``decimal(precision, places)``."""
    return F.round(col_(c), places).cast(f"decimal({precision},{places})")


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]``; NULL stays NULL."""
    c = col_(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as false)."""
    return F.when(cond, 1).otherwise(0).cast("int")


def group_key(c: str | Column) -> Column:
    """A non-NULL text key standing for a value, NULL included.

    Distinct values map to distinct keys and NULL to its own key, so a NULL
    group can be joined with plain equi-joins.
    """
    return F.coalesce(F.concat(F.lit("="), col_(c).cast("string")), F.lit("null"))
