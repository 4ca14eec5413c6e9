"""Arithmetic on prices that may be missing, zero or not finite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative difference below which two doubles differ only by the order they were summed in.
FLOAT_TOLERANCE = 1e-12


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """False for null, NaN and both infinities, and never null itself."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    return F.when(is_finite(value), as_column(value))


def relative_change(current: Column, previous: Column) -> Column:
    """The change as a fraction of `previous`; null if that is missing or zero."""
    return F.try_divide(current - previous, previous)


def round_half_away(value: Column, places: int) -> Column:
    """Round halves away from zero, without the decimal that `round` builds for every row."""
    scaled = value * 10.0**places
    nearest = F.rint(scaled)
    is_half = F.abs(scaled - nearest) == 0.5
    return (
        F.when(is_half, scaled + F.signum(scaled) * 0.5).otherwise(nearest)
        / 10.0**places
    )


def round_half_even(value: Column, places: int) -> Column:
    """Round halves to the even neighbour, as the dashboard shows its figures."""
    return F.rint(value * 10.0**places) / 10.0**places


def zero_if_negligible(value: Column, scale: Column) -> Column:
    """`value`, or exactly zero where it is mere float noise next to `scale`."""
    return F.when(F.abs(value) < FLOAT_TOLERANCE * F.abs(scale), 0.0).otherwise(value)


def subtract_with_tolerance(left: Column, right: Column) -> Column:
    """`left - right`, and exactly zero where the two are equal up to float noise."""
    return zero_if_negligible(left - right, F.greatest(F.abs(left), F.abs(right)))


def trend_direction(current: Column, previous: Column) -> Column:
    """'up' or 'down' against `previous`; 'flat' if they are equal or there is no previous."""
    change = subtract_with_tolerance(current, previous)
    return F.when(change > 0, "up").when(change < 0, "down").otherwise("flat")


def interpolate(low: Column, high: Column, position: Column) -> Column:
    """The value at a fractional `position`, given the values at its floor and ceiling."""
    return low + (high - low) * (position - F.floor(position))


def sorted_quantile(values: Column, probability: float) -> Column:
    """The exact, linearly interpolated quantile of a sorted, non-empty array."""
    position = (F.size(values) - 1) * probability
    low = values[F.floor(position).cast("int")]
    high = values[F.ceil(position).cast("int")]
    return interpolate(low, high, position)
