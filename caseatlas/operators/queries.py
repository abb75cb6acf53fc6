"""Individual load and dashboard transformations, each applied in isolation to a full table.

They show the effect of a single rule on the data, which helps when debugging an unexpected total.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseatlas.days import DayRange
from caseatlas.defaults import FIRST_DAY, HOME_COUNTRY, RELOAD_DAY, THIS_WEEK, TODAY
from caseatlas.operators import filters, summaries
from caseatlas.operators.cleaning import clean, fill_numeric
from caseatlas.operators.ranking import order_reports, preview
from caseatlas.schema import DAY
from caseatlas.sources.tables import read_table


def filter_since(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY
) -> DataFrame:
    """Return the reports dated on or after ``start``."""
    return filters.since(read_table(spark, data_dir, "reports"), start)


def filter_on_date(
    spark: SparkSession, data_dir: str, day: date | None = RELOAD_DAY
) -> DataFrame:
    """Return the reports for a single day."""
    return filters.on_date(read_table(spark, data_dir, "reports"), day)


def date_lookback(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Return the reports in the scheduled refresh's lookback window."""
    return filters.filter_lookback(read_table(spark, data_dir, "reports"), run_date)


def filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop global totals and reports without a country."""
    return filters.drop_totals(read_table(spark, data_dir, "reports"))


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports where both daily changes are non-null and non-negative."""
    return filters.non_negative(read_table(spark, data_dir, "reports"))


def filter_time_range(
    spark: SparkSession, data_dir: str, days: DayRange = THIS_WEEK
) -> DataFrame:
    """Return the regional rows used by the maps and rankings for a date range."""
    return filters.filter_date_range(
        read_table(spark, data_dir, "regional_based"), days
    )


def filter_country(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return one country's daily totals from the snapshot, as a spot check before a load."""
    totals = summaries.country_summary(clean(read_table(spark, data_dir, "reports")))
    return filters.for_country(totals, country)


def filter_hide_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points shown on the full-history death map, which hides zero totals."""
    return filters.drop_zero_totals(
        agg_point_totals(spark, data_dir).drop("confirmed"), "death"
    )


def fill_numeric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports with numeric nulls replaced by 0."""
    return fill_numeric(read_table(spark, data_dir, "reports"))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename report columns for a trend line."""
    aliases = {DAY: "time", "country_region": "country", "confirmed_change": "metric"}
    return filters.project(read_table(spark, data_dir, "reports"), aliases)


def _read_cleaned_reports(
    spark: SparkSession, data_dir: str, day: date | None
) -> DataFrame:
    return clean(filters.on_date(read_table(spark, data_dir, "reports"), day))


def sort_reports(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the cleaned reports sorted by day and place."""
    return order_reports(_read_cleaned_reports(spark, data_dir, day))


def limit_preview(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the first 100 rows of the country summary, ordered by day and country."""
    totals = summaries.country_summary(_read_cleaned_reports(spark, data_dir, day))
    return preview(totals, [DAY, "country"])


def agg_place_day(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Sum cases and deaths by day, place and position."""
    return summaries.sum_by_place_day(_read_cleaned_reports(spark, data_dir, day))


def agg_country_day(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Sum cases and deaths by day and country, across all administrative levels."""
    return summaries.sum_by_country_day(_read_cleaned_reports(spark, data_dir, day))


def agg_point_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases and deaths by map point over the full history."""
    return summaries.sum_by_point(read_table(spark, data_dir, "regional_based"))


def agg_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases and deaths by region over the full history."""
    return summaries.sum_by_region(read_table(spark, data_dir, "regional_based"))
