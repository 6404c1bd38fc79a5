"""Date ranges and calendar column expressions."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calendar:
    """A range of ``days`` consecutive dates, indexed from 0 at ``first``. May be empty."""

    first: date
    days: int

    @classmethod
    def spanning(cls, first: date | None, last: date | None) -> Calendar:
        """Create an inclusive range, empty if either bound is None or the bounds are reversed."""
        if first is None or last is None:
            return cls(date(1970, 1, 1), 0)
        return cls(first, max((last - first).days + 1, 0))

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Calendar:
        """Create the range from a date column's minimum to its maximum."""
        return cls.spanning(*df.selectExpr(f"min({column})", f"max({column})").first())

    @classmethod
    def month(cls, year_month: str) -> Calendar:
        """Create the range for a month given as YYYY-MM."""
        first = date.fromisoformat(f"{year_month}-01")
        return cls(first, monthrange(first.year, first.month)[1])

    @property
    def last(self) -> date:
        return self.date_of(self.days - 1)

    def date_of(self, day_index: int) -> date:
        return self.first + timedelta(days=day_index)

    def clip(self, start: date | None = None, end: date | None = None) -> Calendar:
        """Return the subrange between ``start`` and ``end``, inclusive."""
        return Calendar.spanning(
            max(start or self.first, self.first), min(end or self.last, self.last)
        )

    def after(self, cutoff: date) -> Calendar:
        """Return the subrange strictly after ``cutoff``."""
        return self.clip(start=cutoff + timedelta(days=1))

    def tail(self, days: int) -> Calendar:
        """Return the last ``days`` days, or the whole range if it is shorter."""
        return self.clip(start=self.date_of(self.days - days))

    def before_each(
        self, day_indices: Iterable[int], lookback_days: int
    ) -> list[Calendar]:
        """Return the lookback window before each day, merging overlapping or adjacent windows."""
        windows: list[Calendar] = []
        for day in sorted(day_indices):
            start = self.date_of(day - lookback_days)
            if windows and start <= windows[-1].date_of(windows[-1].days):
                start = windows.pop().first
            windows.append(self.clip(start, self.date_of(day - 1)))
        return windows

    def months(self) -> list[str]:
        """Return the months that overlap the range, as YYYY-MM."""
        return sorted({self.date_of(day).isoformat()[:7] for day in range(self.days)})

    def holds(self, column: str) -> Column:
        """Check whether a date column falls within the range."""
        return F.col(column).between(self.first, self.last)

    def to_day(self, column: Column | str) -> Column:
        """Convert a date column to day indices."""
        return F.datediff(column, F.lit(self.first))

    def to_date(self, day_index: Column | str) -> Column:
        """Convert a column of day indices to dates."""
        return F.date_add(F.lit(self.first), day_index)


def explode_range(values: range) -> Column:
    """Generate one row per value in a range, which may be empty."""
    if not values:
        return F.explode(F.array().cast("array<int>"))
    return F.expr(f"explode(sequence({values[0]}, {values[-1]}, {values.step}))")


def explode_months(start: Column | str, end: Column | str, step: int = 1) -> Column:
    """Generate one row per month start from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(start, end, F.expr(f"INTERVAL {step} MONTH")))


def month_start(column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month")


def week_start(column: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(column, "week")


def month_label(column: str) -> Column:
    """Format a date as YYYY-MM."""
    # Much cheaper per row than date_format, which needs a timestamp and time zone conversion.
    return F.expr(
        f"concat(lpad(year({column}), 4, '0'), '-', lpad(month({column}), 2, '0'))"
    )


def month_diff(start: str, end: str) -> Column:
    """Return the number of whole months between two month start dates."""
    return F.months_between(end, start).cast("long")
