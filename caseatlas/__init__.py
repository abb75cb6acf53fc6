"""Load, validate, aggregate and model daily case reports by place, on Apache Spark."""

from caseatlas.days import ALL_DAYS, DATED, DayRange

__all__ = ["ALL_DAYS", "DATED", "DayRange"]
