"""Bivariate aggregates that return null for a constant column, rather than an error or numerical noise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_variance(column: Column | str) -> Column:
    """Return true if the group has at least two distinct values."""
    return F.coalesce(F.min(column) < F.max(column), F.lit(False))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two columns, which must be null in the same rows."""
    return F.when(
        has_variance(x) & has_variance(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def least_squares_line(x: str, y: str) -> tuple[Column, Column]:
    """Return the slope and intercept of the least-squares fit `y = intercept + slope * x`."""
    return F.when(has_variance(x), F.regr_slope(y, x)), F.when(
        has_variance(x), F.regr_intercept(y, x)
    )
