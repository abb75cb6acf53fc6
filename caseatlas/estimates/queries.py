"""Approximate queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from caseatlas.estimates import sketches
from caseatlas.sinks.versioned_table import published
from caseatlas.sources.tables import read_table


def approx_reporting_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting places over a (country, week) cube, using persisted sketches."""
    weekly_sketches = sketches.place_sketches(read_table(spark, data_dir, "reports"))
    return sketches.count_places(published(weekly_sketches, "place_sketches"))


def approx_band_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest map band thresholds from weekly percentiles of point totals."""
    return sketches.suggest_thresholds(read_table(spark, data_dir, "regional_based"))


def approx_report_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate report delay per country, to show where the three-day lookback misses late data."""
    return sketches.report_delay_percentiles(read_table(spark, data_dir, "reports"))


def approx_heavy_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions that account for at least 0.01% of all cases over the full history."""
    return sketches.find_heavy_hitter_regions(
        read_table(spark, data_dir, "regional_based")
    )
