"""Case and death aggregations. All use map-side partial aggregation, so key skew adds no cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseatlas.functions.places import place_label
from caseatlas.schema import (
    COUNTRY,
    DAY,
    MEASURE_OF_CHANGE,
    MEASURES,
    PLACE,
    POINT,
    POSITION,
    REGIONAL,
)


def sum_changes(reports: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the reports' daily changes by key into ``death`` and ``confirmed``."""
    return reports.groupBy(*keys).agg(
        F.sum("deaths_change").alias("death"),
        F.sum("confirmed_change").alias("confirmed"),
    )


def sum_measures(summary: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum pre-aggregated ``confirmed`` and ``death`` totals by key."""
    return summary.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in MEASURES))


def daily_cases(reports: DataFrame) -> DataFrame:
    """Return ``confirmed`` totals by place and day, ignoring position.

    One row per place and day keeps window partitions bounded, however often a place reports.
    """
    return reports.groupBy(*PLACE, DAY).agg(
        F.sum("confirmed_change").alias("confirmed")
    )


def sum_by_place_day(daily: DataFrame) -> DataFrame:
    """Sum changes by day, place and position. Null subdivisions form separate groups."""
    return sum_changes(daily, DAY, *PLACE, *POSITION)


def sum_by_country_day(daily: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum changes by day and country, including both national and subdivision rows."""
    return sum_changes(daily, DAY, "country_region", *extra_keys)


def label_places(place_day_totals: DataFrame) -> DataFrame:
    """Replace the three place columns with ``region``. Places that share a label are not merged."""
    return place_day_totals.withColumn("region", place_label()).select(
        *REGIONAL.columns
    )


def roll_up_to_country(place_day_totals: DataFrame) -> DataFrame:
    """Roll up daily place totals to country level, giving the same rows as ``country_summary``."""
    totals = sum_measures(
        place_day_totals, DAY, F.col("country_region").alias("country")
    )
    return totals.select(*COUNTRY.columns)


def regional_summary(daily: DataFrame) -> DataFrame:
    """Build candidate rows for the regional serving table."""
    return label_places(sum_by_place_day(daily))


def country_summary(daily: DataFrame, *extra_keys: str) -> DataFrame:
    """Build candidate rows for the country serving table, also grouping by ``extra_keys``."""
    totals = sum_by_country_day(daily, *extra_keys).withColumnRenamed(
        "country_region", "country"
    )
    return totals.select(*COUNTRY.columns, *extra_keys)


def sum_by_point(regional: DataFrame) -> DataFrame:
    """Sum measures by region and position across all days, with the earliest day as ``time``."""
    return regional.groupBy(*POINT).agg(
        F.min(DAY).alias("time"), *(F.sum(name).alias(name) for name in MEASURES)
    )


def sum_by_region(regional: DataFrame) -> DataFrame:
    """Sum measures by region across all days and positions."""
    return sum_measures(regional, "region")


def day_totals(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute daily ``row_count``, measure totals and ``extra_aggs`` for reports or summaries."""
    sums = (F.sum(name).alias(name) for name in MEASURES)
    by_day = df.withColumnsRenamed(MEASURE_OF_CHANGE).groupBy(DAY)
    return by_day.agg(F.count("*").alias("row_count"), *sums, *extra_aggs)


def unpivot_measures(totals: DataFrame) -> DataFrame:
    """Unpivot the two measure columns into rows of ``measure`` and ``metric``."""
    keys = [name for name in totals.columns if name not in MEASURES]
    return totals.unpivot(keys, list(MEASURES), "measure", "metric")
