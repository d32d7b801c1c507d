"""Exact rounded ratios.

Shares and means are rounded half away from zero to a fixed number of decimal
places using integer arithmetic, so no value passes through a double and no
intermediate rounding can move a result across a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _div(a: Column, b: Column) -> Column:
    """Integral division of two non-negative BIGINT expressions."""
    return F.call_function("div", a, b)


def round_ratio(num: Column, den: Column, scale: int = 2, precision: int = 18) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    Both arguments are integral.  NULL when ``den`` is NULL or 0 or ``num`` is
    NULL.  The result is a DECIMAL(precision, scale).
    """
    factor = 10**scale
    n = num.cast("long")
    d = den.cast("long")
    mag = _div(F.abs(n) * F.lit(2 * factor) + F.abs(d), F.abs(d) * F.lit(2))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    units = (mag * sign).cast(DecimalType(38, 0))
    value = units / F.lit(factor).cast(DecimalType(38, 0))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None)).otherwise(
        value.cast(DecimalType(precision, scale))
    )


def percentage(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half up, as DECIMAL(5, 2)."""
    return round_ratio(part.cast("long") * F.lit(100), whole, scale=scale, precision=3 + scale)


def exact_mean(values: str | Column, scale: int = 2) -> Column:
    """Aggregate: the exact mean of the non-NULL values, rounded, DECIMAL(18, 2)."""
    col = F.col(values) if isinstance(values, str) else values
    return round_ratio(F.sum(col), F.count(col), scale=scale, precision=18)
