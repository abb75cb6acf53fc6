"""Estimate reproduction numbers and day-of-week seasonality from case counts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseatlas.days import DayRange
from caseatlas.operators.cleaning import filter_valid_reports
from caseatlas.operators.series import fill_missing_days, day_window
from caseatlas.operators.summaries import sum_by_country_day
from caseatlas.quality.timelines import spread_over_gaps
from caseatlas.schema import DAY, PLACE

# Serial interval in days: a gamma distribution with a mean of 5, truncated at 14.
_INTERVAL_SHAPE = 4
_INTERVAL_SCALE = 1.25
_LONGEST_INTERVAL = 14
# A weak gamma prior on the reproduction number.
_PRIOR_SHAPE, _PRIOR_RATE = 1, 0.2


def serial_interval_weights() -> dict[int, float]:
    """Return the discretised serial interval distribution, keyed by lag in days."""
    density = {
        days: days ** (_INTERVAL_SHAPE - 1) * math.exp(-days / _INTERVAL_SCALE)
        for days in range(1, _LONGEST_INTERVAL + 1)
    }
    return {days: value / sum(density.values()) for days, value in density.items()}


def reproduction_numbers(
    reports: DataFrame, days: DayRange, min_cases: int = 12
) -> DataFrame:
    """Estimate the reproduction number ``r`` per place and day over a trailing seven-day window.

    Returns the posterior mean and standard deviation from Cori et al., "A New Framework and Software
    to Estimate Time-Varying Reproduction Numbers During Epidemics" (2013). An estimate requires a
    full lookback history, with both weekly cases and total infectiousness of at least
    ``min_cases``. Each report's cases are first distributed over the days it covers, so that a
    reporting gap and its backlog are not mistaken for a drop and a surge.
    """
    place_window = day_window()
    trailing_week = place_window.rowsBetween(-6, 0)
    weighted_lags = (
        F.lag("cases_7d", lag).over(place_window) * w
        for lag, w in serial_interval_weights().items()
    )
    rolling_totals = (
        spread_over_gaps(reports, days)
        .withColumn("days_7d", F.count("*").over(trailing_week))
        .withColumn(
            "cases_7d",
            F.when(F.col("days_7d") == 7, F.sum("spread").over(trailing_week)),
        )
        .withColumn("infectious", sum(weighted_lags))
        .filter(
            (F.col("cases_7d") >= min_cases) & (F.round("infectious", 6) >= min_cases)
        )
    )
    shape = F.col("cases_7d") + _PRIOR_SHAPE
    rate = F.col("infectious") + _PRIOR_RATE
    return rolling_totals.select(
        *PLACE,
        DAY,
        "cases_7d",
        (shape / rate).alias("r"),
        (F.sqrt(shape) / rate).alias("r_sd")
    )


def weekday_seasonality_factors(reports: DataFrame, days: DayRange) -> DataFrame:
    """Compute cases relative to the centred weekly mean, per country and ``weekday`` (0 is Monday).

    A ``factor`` of 0.5 means that half the mean is normal for that weekday. It is the median over
    the ``weeks`` that have cases, which makes it robust to backlog spikes and data errors.
    """
    keys = ["country_region"]
    centred_week = day_window(keys).rowsBetween(-3, 3)
    series = fill_missing_days(
        sum_by_country_day(filter_valid_reports(reports, days)), keys, "confirmed"
    )
    return (
        series.withColumn("days_7d", F.count("*").over(centred_week))
        .withColumn("cases_7d", F.sum("confirmed").over(centred_week))
        .filter((F.col("days_7d") == 7) & (F.col("cases_7d") > 0))
        .groupBy(*keys, F.weekday(DAY).alias("weekday"))
        .agg(
            F.count("*").alias("weeks"),
            F.median(F.col("confirmed") * 7 / F.col("cases_7d")).alias("factor"),
        )
    )
