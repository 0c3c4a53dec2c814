"""Money arithmetic.

Amounts stay ``decimal`` while they are summed or averaged, so totals are exact
in cents and rounding is half up in decimal; they turn into ``double`` only in
the report columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(x: Column) -> Column:
    """Round half up to 2 places in decimal, then give a double."""
    return F.round(x, 2).cast("double")


def mean_half_up(total: Column, count: Column) -> Column:
    """``total / count`` rounded half up to 2 places, as double.

    ``total`` is an exact decimal sum and ``count`` the number of non-NULL values
    behind it, so the mean is rounded once, in decimal. NULL when ``count`` is 0.
    """
    return F.round(F.try_divide(total, count.cast("decimal(20,0)")), 2).cast("double")


def cents(x: Column) -> Column:
    """A double money amount back as ``decimal(20,2)``, for exact sums."""
    return x.cast("decimal(20,2)")
