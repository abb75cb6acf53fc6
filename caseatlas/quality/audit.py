"""Snapshot profiling, duplicate detection and auditing of the cleaning rules."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseatlas.functions.dates import day_literal
from caseatlas.functions.positions import is_missing
from caseatlas.operators.cleaning import filter_valid_reports
from caseatlas.operators.records import latest_record
from caseatlas.schema import CHANGES, DAY, PLACE, POSITION, WORLD
from caseatlas.sinks.versioned_table import VersionedTable

KEPT = "kept"


def cleaning_outcome(start: date) -> Column:
    """Return the first cleaning rule a report fails in a load from ``start``, or ``kept``."""
    confirmed, deaths = map(F.col, CHANGES)
    return (
        F.when(F.isnull(DAY), "no_date")
        .when(F.col(DAY) < day_literal(start), "before_start")
        .when(F.isnull("country_region"), "no_country")
        .when(F.col("country_region") == WORLD, "total_row")
        .when(confirmed.isNull() | deaths.isNull(), "null_change")
        .when((confirmed < 0) | (deaths < 0), "negative_change")
        .otherwise(KEPT)
    )


def audit_cleaning(
    reports: DataFrame, start: date, quarantine: VersionedTable
) -> DataFrame:
    """Quarantine the rows that the load drops, and summarize all rows by day and outcome."""
    classified = reports.withColumn("outcome", cleaning_outcome(start))
    quarantine.publish(classified.filter(F.col("outcome") != KEPT))
    return classified.groupBy(DAY, "outcome").agg(
        F.count("*").alias("row_count"),
        F.sum(F.zeroifnull("confirmed_change")).alias("confirmed"),
        F.sum(F.zeroifnull("deaths_change")).alias("death"),
        F.count_if(is_missing("latitude") | is_missing("longitude")).alias(
            "no_position"
        ),
    )


def profile_columns(reports: DataFrame, today: date) -> DataFrame:
    """Count missing, distinct and suspect values in each required column, in a single scan."""
    suspect_rules = {
        DAY: lambda day: day > day_literal(today),
        **dict.fromkeys(PLACE, lambda name: (name == "") | (name != F.trim(name))),
        "latitude": lambda degrees: F.abs(degrees) > 90,
        "longitude": lambda degrees: F.abs(degrees) > 180,
        **dict.fromkeys(CHANGES, lambda change: change < 0),
    }
    normalized = reports.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in POSITION}
    )
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("missing"),
            F.count_distinct(name).alias("distinct_values"),
            F.count_if(is_suspect(F.col(name))).alias("suspect"),
        )
        for name, is_suspect in suspect_rules.items()
    )
    return normalized.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def find_duplicates(reports: DataFrame) -> DataFrame:
    """Find places with multiple valid reports for a day, and the resulting overcount of cases.

    The latest record is treated as authoritative.
    """
    confirmed_differs, deaths_differ = (F.min(name) != F.max(name) for name in CHANGES)
    records = (
        filter_valid_reports(reports)
        .groupBy(DAY, *PLACE, "load_time", "id", *CHANGES)
        .count()
    )
    daily_stats = records.groupBy(DAY, *PLACE).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("records"),
        (confirmed_differs | deaths_differ).alias("conflicting"),
        latest_record("confirmed_change").alias("latest"),
        F.sum(F.col("count") * F.col("confirmed_change")).alias("counted"),
    )
    return (
        daily_stats.filter(F.col("row_count") > 1)
        .withColumn("latest_id", F.col("latest.id"))
        .withColumn(
            "excess_confirmed", F.col("counted") - F.col("latest.confirmed_change")
        )
        .drop("latest", "counted")
    )
