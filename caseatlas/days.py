"""Date ranges, used both to filter rows and to select the dates a load overwrites."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseatlas.functions.dates import day_literal
from caseatlas.schema import DAY

# A scheduled refresh starts three days before its run date; the dashboard shows seven days.
LOOKBACK_DAYS = 3
DASHBOARD_DAYS = 7


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that end unbounded.

    Null dates match only a range that is unbounded at both ends.
    """

    first: date | None = None
    last: date | None = None

    @classmethod
    def single(cls, day: date | None) -> DayRange:
        """Return a single-day range, or an unbounded range if ``day`` is ``None``."""
        return cls(day, day)

    @classmethod
    def ending(cls, last: date, days: int = DASHBOARD_DAYS) -> DayRange:
        """Return a range of ``days`` calendar days ending on ``last``, inclusive."""
        return cls(last - timedelta(days - 1), last)

    @classmethod
    def looking_back(cls, as_of: date, days: int = LOOKBACK_DAYS) -> DayRange:
        """Return a range starting ``days`` days before ``as_of``, with no upper bound."""
        return cls(as_of - timedelta(days))

    def __contains__(self, day: date | None) -> bool:
        if day is None:
            return self.first is None and self.last is None
        return (self.first or date.min) <= day <= (self.last or date.max)

    def includes(self, other: DayRange) -> bool:
        """Return whether this range fully contains ``other``, accounting for null dates."""
        days = (other.first or date.min, other.last or date.max, None)
        return all(day in self for day in days if day in other)

    def overlaps(self, other: DayRange) -> bool:
        return (self.first or date.min) in other or (other.first or date.min) in self

    def covers(self, column: str = DAY) -> Column:
        """Return a predicate equivalent to ``in`` that Spark can push down to a scan."""
        predicate = F.lit(True)
        if self.first is not None:
            predicate &= F.col(column) >= day_literal(self.first)
        if self.last is not None:
            predicate &= F.col(column) <= day_literal(self.last)
        return predicate


ALL_DAYS = DayRange()
DATED = DayRange(date.min)
