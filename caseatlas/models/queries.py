"""Clustering, curve fitting and forecasting queries over the tables in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from caseatlas.days import DayRange
from caseatlas.defaults import HISTORY, LAST_WEEK_END, THIS_WEEK, TODAY
from caseatlas.models import clusters, fits, forecasts, nowcast, transmission, waves
from caseatlas.sources.tables import read_downloads, read_table


def hotspot_clusters(
    spark: SparkSession, data_dir: str, days: DayRange = THIS_WEEK
) -> DataFrame:
    """Cluster points with at least 100 cases into outbreak areas by single linkage within 50 km."""
    return clusters.cluster_outbreak_areas(
        read_table(spark, data_dir, "regional_based"), days
    )


def map_marker_clusters(
    spark: SparkSession, data_dir: str, days: DayRange = THIS_WEEK
) -> DataFrame:
    """Reduce the case map to at most 50 markers placed at case-weighted centroids."""
    return clusters.cluster_map_markers(
        read_table(spark, data_dir, "regional_based"), days
    )


def curve_shape_clusters(
    spark: SparkSession, data_dir: str, days: DayRange = HISTORY
) -> DataFrame:
    """Group regions into eight clusters by their normalised weekly case curves."""
    return clusters.cluster_curve_shapes(
        read_table(spark, data_dir, "regional_based"), days
    )


def growth_rate_fit(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Fit each place's current growth rate over the last four weeks."""
    return fits.fit_growth_rates(
        read_table(spark, data_dir, "reports"), DayRange.ending(today, 28)
    )


def death_lag_fit(
    spark: SparkSession, data_dir: str, history: DayRange = HISTORY
) -> DataFrame:
    """Estimate each region's case-to-death lag in days and its case fatality rate."""
    days = DayRange(history.first + timedelta(fits.MAX_DEATH_LAG), history.last)
    return fits.fit_death_lags(read_table(spark, data_dir, "regional_based"), days)


def forecast_next_week(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK_END
) -> DataFrame:
    """Return each place's forecast and actual cases for the week after ``cutoff``."""
    return forecasts.forecast_cases(read_table(spark, data_dir, "reports"), cutoff)


def band_rise_warning(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK_END
) -> DataFrame:
    """Return each region's band rise probability and actual outcome for the week after ``cutoff``."""
    return forecasts.band_rise_odds(
        read_table(spark, data_dir, "regional_based"), cutoff
    )


def nowcast_recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final country totals for the last seven days, whose data is still incomplete."""
    return nowcast.estimate_final_totals(*read_downloads(spark, data_dir))


def epidemic_waves(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find the start, peak and end of each place's waves up to ``today``, to annotate trend lines."""
    return waves.find_waves(
        read_table(spark, data_dir, "reports"), DayRange(last=today)
    )


def reproduction_number(
    spark: SparkSession, data_dir: str, days: DayRange = HISTORY
) -> DataFrame:
    """Estimate the reproduction number per place and day; above 1, an outbreak is growing."""
    return transmission.reproduction_numbers(
        read_table(spark, data_dir, "reports"), days
    )


def weekday_rhythm(
    spark: SparkSession, data_dir: str, days: DayRange = HISTORY
) -> DataFrame:
    """Estimate each country's day-of-week seasonality in cases, relative to trend."""
    return transmission.weekday_seasonality_factors(
        read_table(spark, data_dir, "reports"), days
    )
