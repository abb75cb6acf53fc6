"""Dashboard queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseatlas.dashboard import maps, previews, rankings, trends, views
from caseatlas.days import DayRange
from caseatlas.defaults import HISTORY, HOME_COUNTRY, THIS_WEEK
from caseatlas.sources.tables import read_table


def preview_daily(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the first 100 cleaned reports, ordered by id."""
    return previews.preview_daily_rows(read_table(spark, data_dir, "reports"), day)


def preview_regional(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the earliest 100 regional summary rows, without validating or loading them."""
    return previews.preview_regional_rows(read_table(spark, data_dir, "reports"), day)


def source_to_top_regions(
    spark: SparkSession, data_dir: str, days: DayRange = THIS_WEEK
) -> DataFrame:
    """Return the top 10 regions by new cases, computed directly from the raw snapshot."""
    return rankings.top_reported_regions(read_table(spark, data_dir, "reports"), days)


def top_regions_every_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 regions by rolling 7-day cases, with the previous day's rank."""
    return rankings.ranking_history(read_table(spark, data_dir, "regional_based"))


def top_divisions_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 second-level divisions by new cases per country and week."""
    return rankings.top_divisions(read_table(spark, data_dir, "reports"))


def view_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged view's time range to dates, flagging malformed or empty ranges."""
    return views.resolve_ranges(read_table(spark, data_dir, "dashboard_views"))


def view_trends(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return case and death trends per logged view, defaulting null countries to ``country``."""
    view_log = read_table(spark, data_dir, "dashboard_views")
    return views.trends_per_view(
        view_log, read_table(spark, data_dir, "country_based"), country
    )


def view_top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 regions by cases for each distinct time range in the view log."""
    view_log = read_table(spark, data_dir, "dashboard_views")
    return views.top_regions_per_range(
        view_log, read_table(spark, data_dir, "regional_based")
    )


def weekly_map_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly case and death maps with severity bands directly from the raw snapshot."""
    return maps.build_weekly_frames(read_table(spark, data_dir, "reports"))


def map_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count map points per week-over-week severity band transition."""
    return maps.count_band_transitions(read_table(spark, data_dir, "regional_based"))


def map_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly totals per grid cell at four zoom levels, so large maps can be rendered."""
    return maps.aggregate_grid_cells(read_table(spark, data_dir, "regional_based"))


def place_trends_smoothed(
    spark: SparkSession, data_dir: str, days: DayRange = HISTORY
) -> DataFrame:
    """Build a gap-filled daily series per place, with a 7-day rolling mean and a running total."""
    return trends.smoothed_trends(read_table(spark, data_dir, "reports"), days)


def weekly_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cases, deaths and growth per first-level division, country and world."""
    return trends.aggregate_level_totals(read_table(spark, data_dir, "reports"))
