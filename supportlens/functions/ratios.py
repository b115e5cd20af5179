"""Ratios and shares that stay null instead of failing on a zero divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def share_true(condition: Column) -> Column:
    """Share of rows where ``condition`` is true; null and false count as not true."""
    return F.avg(F.when(condition, 1.0).otherwise(0.0))


def share_null(col: str) -> Column:
    return F.avg(F.when(F.col(col).isNull(), 1.0).otherwise(0.0))


def is_true(col: str) -> Column:
    """True only for a true flag; false and null are not true."""
    return F.coalesce(F.col(col), F.lit(False))


def wilson_bounds(k: Column, n: Column, z: float = 1.96) -> tuple[Column, Column]:
    """Lower and upper Wilson score interval of k successes in n trials.

    The bounds are exactly 0 when k is 0 and exactly 1 when k is n (their
    closed-form values), so rounding never splits ties when ranking on them."""
    p = k.cast("double") / n
    z2 = z * z
    centre = p + F.lit(z2) / (F.lit(2.0) * n)
    spread = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + F.lit(z2) / (F.lit(4.0) * n * n))
    scale = F.lit(1.0) + F.lit(z2) / n
    low = F.when(k == F.lit(0), F.lit(0.0)).otherwise((centre - spread) / scale)
    high = F.when(k == n, F.lit(1.0)).otherwise((centre + spread) / scale)
    return low, high
