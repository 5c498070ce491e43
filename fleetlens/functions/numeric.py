"""Numeric column helpers shared by every job.

Rounding follows the "scale, round half to even, unscale" rule used for all
reported figures, so that Spark results equal those of NumPy-style code and of
SQL engines that use ``round_even(x * 10^d) / 10^d``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(col: Column, digits: int) -> Column:
    """Round half to even after scaling by 10**digits (NaN-free input expected)."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def clip(col: Column, low: float | None, high: float | None) -> Column:
    """Clip into [low, high] while keeping nulls null.

    ``least``/``greatest`` skip nulls, so a bare ``greatest(lit(0), c)`` would
    turn a missing value into 0; the guard keeps it missing.
    """
    out = col
    if low is not None:
        out = F.greatest(out, F.lit(float(low)))
    if high is not None:
        out = F.least(out, F.lit(float(high)))
    return F.when(col.isNotNull(), out)


def nan_to_null(col: Column) -> Column:
    """Treat NaN as missing."""
    return F.when(~F.isnan(col), col)


def minutes_to_micros(col: Column) -> Column:
    """Convert minutes to whole microseconds, rounded half to even, as a long."""
    return F.rint(col * F.lit(60_000_000.0)).cast("long")


def micros_to_minutes(col: Column) -> Column:
    return col.cast("double") / F.lit(60_000_000.0)
