"""Numeric expressions shared by the panel and statistics modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def percent(numerator: str, denominator: str) -> Column:
    """Return ``100 * (numerator / denominator)`` as a double; null if either is null or ``denominator`` is 0.

    The division must come first: reordering the operations can change floating-point rounding and
    move a near-tie across a tile boundary.
    """
    return F.try_divide(F.col(numerator).cast("double"), denominator) * 100.0


def histogram_bin(value_col: str, width: float) -> Column:
    """Assign values to order-preserving log-scale bins with a relative width of about ``width``; null stays null.

    Bin edges are data-independent, and the full double range spans fewer than ``1500 / width`` bins.
    """
    return F.signum(value_col) * F.rint(F.log1p(F.abs(value_col) * 1e12) / width)


def pearson(x: str, y: str) -> Column:
    """Aggregate: return the Pearson correlation of two columns, or null where ``corr`` would divide by zero."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def has_multiple_values(column: str) -> Column:
    """Aggregate: return whether the column has at least two distinct values."""
    return F.min(column) < F.max(column)


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with exactly 0 to suppress floating-point noise."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)
