"""Numeric helpers: rounded ratios of decimal sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``num / den`` rounded once, half up, to ``scale`` places, as DOUBLE; NULL
    when den is 0 or NULL.  Both are decimals of up to three places, so the
    whole-number division is exact."""
    num, den = ((F.abs(c) * 1000).cast("decimal(32,0)") for c in (numerator, denominator))
    halves = F.call_function("div", num * (2 * 10**scale) + den, F.when(den != 0, den * 2))
    return F.signum(numerator * denominator) * halves / float(10**scale)
