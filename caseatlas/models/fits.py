"""Closed-form least-squares fits, computed for all places at once."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseatlas.days import DayRange
from caseatlas.functions.dates import day_literal
from caseatlas.operators.cleaning import filter_valid_reports
from caseatlas.operators.filters import filter_date_range
from caseatlas.operators.summaries import daily_cases, sum_measures
from caseatlas.schema import DAY, MEASURES, PLACE

MAX_DEATH_LAG = 21


def fit_growth_rates(
    reports: DataFrame, days: DayRange, min_days: int = 14
) -> DataFrame:
    """Fit a linear trend to each place's ``ln(1 + cases)`` over its reported days.

    ``daily_factor`` is the daily growth factor, and ``fitted_level`` is the fitted ``1 + cases`` on
    the last day of ``days``.
    """
    log_cases = F.log1p("confirmed")
    day_offset = F.datediff(DAY, day_literal(days.last))
    fits = (
        daily_cases(filter_valid_reports(reports, days))
        .groupBy(*PLACE)
        .agg(
            F.count("*").cast("int").alias("days"),
            F.exp(F.regr_slope(log_cases, day_offset)).alias("daily_factor"),
            F.exp(F.regr_intercept(log_cases, day_offset)).alias("fitted_level"),
        )
    )
    return fits.filter(F.col("days") >= min_days)


def fit_death_lags(
    regional: DataFrame,
    days: DayRange,
    max_lag: int = MAX_DEATH_LAG,
    min_deaths: int = 100,
) -> DataFrame:
    """Find each region's best-fitting lag and rate for ``death(t) = rate * confirmed(t - lag)``.

    ``days`` is the date range of the deaths, and missing days count as 0. A lag's squared error is
    the sum of squared deaths minus the explained sum of squares, so the best lag maximises the latter.
    """
    case_days = DayRange(days.first - timedelta(max_lag), days.last)
    # Each region's series has one entry per day, so the date range bounds its size.
    series = (
        sum_measures(filter_date_range(regional, case_days), "region", DAY)
        .groupBy("region")
        .agg(
            F.sum(F.when(days.covers(), F.col("death"))).alias("deaths"),
            F.map_from_entries(
                F.collect_list(F.struct(DAY, F.struct(*MEASURES)))
            ).alias("by_day"),
        )
        .filter(F.col("deaths") >= min_deaths)
        .withColumns(
            {
                "x": _dense_daily_series("confirmed", case_days),
                "y": _dense_daily_series("death", days),
            }
        )
    )
    lagged_cases = F.slice("x", max_lag + 1 - F.col("lag_days"), F.size("y"))
    xy, xx = F.col("xy"), F.col("xx")
    explained_sum_squares = xy * xy / xx
    rate = (xy / xx).alias("rate")
    return (
        series.withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .withColumns(
            {
                "xy": _dot(lagged_cases, F.col("y")),
                "xx": _dot(lagged_cases, lagged_cases),
            }
        )
        .groupBy("region", "deaths")
        .agg(
            F.min(
                F.when(xx > 0, F.struct(-explained_sum_squares, "lag_days", rate))
            ).alias("best")
        )
        .filter(F.isnotnull("best"))
        .select("region", "deaths", "best.lag_days", "best.rate")
    )


def _dense_daily_series(measure: str, days: DayRange) -> Column:
    """Build an array of daily ``measure`` values from the ``by_day`` map, filling gaps with 0."""
    dates = F.sequence(day_literal(days.first), day_literal(days.last))
    return F.transform(
        dates, lambda day: F.coalesce(F.col("by_day")[day][measure], F.lit(0.0))
    )


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
