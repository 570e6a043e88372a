"""Aggregate statistics that stay NULL, instead of failing, on degenerate input.

With ANSI mode on, Spark's `corr` divides by zero on a constant column. These
versions return NULL for fewer than two pairs or a constant side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _both(x: Column, y: Column) -> tuple[Column, Column]:
    """Restrict each side to the pairs where both are present."""
    present = x.isNotNull() & y.isNotNull()
    return F.when(present, x), F.when(present, y)


def guarded_correlation(x: Column, y: Column) -> Column:
    """Sample Pearson correlation of the pairs with both values present.

    NULL when there are fewer than two pairs or either side is constant.
    """
    px, py = _both(x, y)
    n = F.count(px)
    varying = (F.min(px) < F.max(px)) & (F.min(py) < F.max(py))
    value = F.covar_samp(px, py) / (F.stddev_samp(px) * F.stddev_samp(py))
    # Rounding can push a perfect correlation a hair past 1.
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))
    return F.when((n >= 2) & varying, clipped)


def guarded_slope(y: Column, x: Column) -> Column:
    """Least-squares slope of y on x over the pairs with both present.

    NULL when there are fewer than two pairs or x is constant.
    """
    px, py = _both(x, y)
    n = F.count(px)
    return F.when((n >= 2) & (F.min(px) < F.max(px)), F.covar_samp(px, py) / F.var_samp(px))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
