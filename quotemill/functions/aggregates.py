"""Aggregate expressions for price dispersion and forecast error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column | str) -> Column:
    """Return whether the group has more than one distinct value.

    Variance is not a reliable test: merging partial variances introduces floating-point error
    even when all values are equal.
    """
    return F.min(value) < F.max(value)


def volatility(value: Column | str) -> Column:
    """Return the population standard deviation, or exactly zero if all values are equal."""
    return F.when(has_multiple_values(value), F.stddev_pop(value)).otherwise(0.0)


def mae(error: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(error))


def rmse(error: Column) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(F.avg(error * error))


def mape(error: Column, actual: Column) -> Column:
    """Return the mean absolute percentage error, ignoring rows where `actual` is zero."""
    return F.avg(F.abs(F.try_divide(error, actual)) * 100)


def r_squared(error: Column, actual: Column) -> Column:
    """Return the coefficient of determination, or null if the actuals have no variance."""
    return F.when(
        has_multiple_values(actual),
        1 - F.try_divide(F.avg(error * error), F.var_pop(actual)),
    )
