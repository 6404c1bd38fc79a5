"""Rolling statistics of a product's daily demand, computed from prefix sums.

``operators.demand.running_demand`` builds two arrays per product. Element ``d`` holds the
cumulative units, or squared units, of all days before day ``d``. The sum over a window of any
length is then the difference of two elements. The sums are exact integers, so results do not
depend on Spark's aggregation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUNNING_UNITS = "running_units"
RUNNING_SQUARES = "running_squares"

WEEK_DAYS = 7
MEAN_DAYS = 7
VOLATILITY_DAYS = 28


def square(units: Column) -> Column:
    """Square ``units`` as an exact decimal, since high-volume products can overflow a bigint."""
    return units.cast("decimal(15, 0)") * units.cast("decimal(15, 0)")


def stddev_from_sums(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation from exact sums: 0 if constant, null if count < 2."""
    numerator = (count * sum_squares - square(total)).cast("double")
    return F.sqrt(F.try_divide(numerator, count * (count - 1.0)))


def units_between(start: Column, stop: Column) -> Column:
    """Return total demand from day ``start`` (inclusive) to day ``stop`` (exclusive)."""
    return _window_sum(RUNNING_UNITS, start, stop)


def units_on(day: Column) -> Column:
    """Return the demand on a single day."""
    return units_between(day, day + 1)


def days_before(day: Column, window_days: int) -> Column:
    """Return the length of the lookback window before ``day``, clipped to the calendar start."""
    return F.least(day, F.lit(window_days))


def rolling_mean(day: Column, window_days: int = MEAN_DAYS) -> Column:
    """Compute mean demand over up to ``window_days`` prior days; null on the first day."""
    count = days_before(day, window_days)
    return F.try_divide(units_between(day - count, day), count)


def rolling_stddev(day: Column, window_days: int = VOLATILITY_DAYS) -> Column:
    """Compute the sample standard deviation of demand over up to ``window_days`` prior days."""
    count = days_before(day, window_days)
    start = day - count
    return stddev_from_sums(
        count, units_between(start, day), _window_sum(RUNNING_SQUARES, start, day)
    )


def _window_sum(prefix_sum_col: str, start: Column, stop: Column) -> Column:
    return F.get(prefix_sum_col, stop) - F.get(prefix_sum_col, start)
