"""Arithmetic and aggregate expressions that handle degenerate input safely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def percent_change(first: Column, last: Column) -> Column:
    """Return the percent change from ``first`` to ``last``, or null if ``first`` is zero."""
    return try_divide(last - first, first) * 100


def varies(value: Column | str) -> Column:
    """Aggregate: check whether a group has at least two distinct values.

    Variance is unreliable here: merging partial aggregates leaves it slightly above zero.
    """
    return F.min(value) < F.max(value)


def pearson_correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate: return Pearson's r, or 0 if either column is constant. Nulls must be paired."""
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return coalesce(when(varies(x) & varies(y), correlation), lit(0.0))


def exact_mean(score: Column | str) -> Column:
    """Aggregate: return a decimal mean with enough scale for exact rounding and comparison.

    ``avg`` adds only four digits to the input scale, so rounding its result causes double rounding.
    """
    return try_divide(F.sum(score), count(score))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the inclusive range from ``low`` to ``high``."""
    return least(greatest(value, lit(low)), lit(high))
