"""Trend lines for every place and every level of the geographic hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseatlas.days import DayRange
from caseatlas.functions.dates import week_start
from caseatlas.operators.cleaning import filter_valid_reports
from caseatlas.operators.filters import filter_not_null
from caseatlas.operators.series import (
    partitioned_case_series,
    value_at_day_offset,
    fill_missing_days,
    day_window,
    cumulative_window,
)
from caseatlas.operators.summaries import sum_changes
from caseatlas.schema import DAY, MEASURES, PLACE


def smoothed_trends(reports: DataFrame, days: DayRange) -> DataFrame:
    """Build a daily case series per place, with a 7-day rolling mean and a running total.

    Missing days between a place's first and last report are filled in.
    """
    series = fill_missing_days(
        partitioned_case_series(filter_valid_reports(reports, days)), PLACE, "confirmed"
    )
    place_window = day_window()
    rolling_sum = F.sum("confirmed").over(place_window.rowsBetween(-6, 0))
    return series.withColumns(
        {
            "mean_7d": F.when(F.row_number().over(place_window) >= 7, rolling_sum / 7),
            "running_confirmed": F.sum("confirmed").over(
                cumulative_window(place_window)
            ),
        }
    )


def aggregate_level_totals(reports: DataFrame) -> DataFrame:
    """Roll up weekly totals to first-level division, country and world.

    ``growth`` is the week-over-week case ratio. Only second-level reports are summed, to avoid
    double counting across levels.
    """
    place_cols = list(PLACE[:2])
    second_level = filter_not_null(filter_valid_reports(reports), "admin_region_2")
    division_totals = sum_changes(
        second_level, week_start(DAY).alias("week"), *place_cols
    )
    level = (
        F.when(F.grouping("country_region") == 1, "world")
        .when(F.grouping("admin_region_1") == 1, "country")
        .otherwise("division")
    )
    grouping_sets = [["week", *place_cols[:depth]] for depth in range(3)]
    totals = division_totals.groupingSets(grouping_sets, "week", *place_cols).agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in MEASURES)
    )
    prev_week_cases = value_at_day_offset(
        "confirmed", -7, day_window(["level", *place_cols], "week")
    )
    growth = F.try_divide("confirmed", prev_week_cases)
    return totals.select(
        "week", "level", *place_cols, *MEASURES, growth.alias("growth")
    )
