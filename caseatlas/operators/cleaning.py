"""Cleaning rules that transform source reports into rows of the daily table."""

from pyspark.sql import DataFrame

from caseatlas.days import DATED, DayRange
from caseatlas.operators.filters import drop_totals, filter_date_range, non_negative


def filter_valid_reports(reports: DataFrame, days: DayRange = DATED) -> DataFrame:
    """Keep reports within ``days`` that have a country and both change columns non-negative.

    Duplicates are kept. A negative correction or a null change drops the whole row.
    """
    return non_negative(drop_totals(filter_date_range(reports, days)))


def fill_numeric(df: DataFrame, value: float = 0) -> DataFrame:
    """Replace null and NaN in every numeric column. Strings, dates and timestamps are unchanged."""
    return df.na.fill(value)


def clean(reports: DataFrame, days: DayRange = DATED) -> DataFrame:
    """Return the valid reports with all their columns, filling missing numeric values with 0.

    Filtering runs first, so that rows with a null change are dropped instead of counted as 0.
    """
    return fill_numeric(filter_valid_reports(reports, days))
