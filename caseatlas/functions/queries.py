"""Queries that each apply a single column expression to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseatlas.functions import places
from caseatlas.functions.bands import THRESHOLDS, band, relative_band
from caseatlas.functions.dates import format_day, parse_day
from caseatlas.operators.summaries import sum_by_region
from caseatlas.schema import MEASURES, PLACE
from caseatlas.sources.tables import read_table


def place_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct place in the snapshot with its dashboard label."""
    distinct_places = read_table(spark, data_dir, "reports").select(*PLACE).distinct()
    return distinct_places.withColumn("region", places.place_label())


def date_parse_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the start of each logged range as a date, where valid, and format it back to text."""
    day = parse_day(F.col("range_from"))
    views = read_table(spark, data_dir, "dashboard_views").select(
        "view_id", "range_from"
    )
    return views.withColumns({"day": day, "day_text": format_day(day)})


def band_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign map bands to each regional row's cases and deaths using fixed thresholds."""
    bands = (
        band(F.col(name), THRESHOLDS[name]).alias(f"{name}_band") for name in MEASURES
    )
    return read_table(spark, data_dir, "regional_based").select("id", *MEASURES, *bands)


def band_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band each region's total cases relative to the minimum and maximum across regions."""
    totals = sum_by_region(read_table(spark, data_dir, "regional_based")).drop("death")
    low, high = (
        totals.select(agg_func("confirmed")).scalar() for agg_func in (F.min, F.max)
    )
    return totals.withColumn("band", relative_band(F.col("confirmed"), low, high))
