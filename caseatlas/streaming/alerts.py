"""Alerts for places whose rolling seven-day case total moves into a higher map band."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from caseatlas.functions.bands import band
from caseatlas.functions.dates import week_start
from caseatlas.locations import Location
from caseatlas.operators.cleaning import filter_valid_reports
from caseatlas.operators.joins import null_safe_join
from caseatlas.schema import DAY, PLACE, PLACE_DDL
from caseatlas.sinks.day_table import DayTable
from caseatlas.streaming.runner import foreach_cached_batch

_KEY = (*PLACE, "week")


def alert_table(spark: SparkSession, root: str | Location) -> DayTable:
    """Open the table of current alerts, partitioned by week."""
    metrics_ddl = "confirmed_7d long, previous_band int, band int"
    schema = StructType.fromDDL(f"{PLACE_DDL}, {DAY} date, {metrics_ddl}, week date")
    return DayTable(spark, root, schema, key="week")


def sliding_totals(reports: DataFrame) -> DataFrame:
    """Compute an array of eight rolling seven-day ``totals`` per place and week.

    The windows end on each day from the previous Sunday through the week's own Sunday, which is
    all the input that week's alerts need. A report contributes to its own week and the next, so
    the state has one entry per place and week, and a late report updates two entries.
    """
    report_week = week_start(DAY)
    exploded = filter_valid_reports(reports).withColumn(
        "week", F.explode(F.array(report_week, report_week + 7))
    )
    day_offset = F.datediff(DAY, "week")

    def sum_window_ending_on(weekday: int) -> Column:
        in_window = day_offset.between(weekday - 6, weekday)
        return F.sum(F.when(in_window, F.col("confirmed_change")).otherwise(0))

    return exploded.groupBy(*_KEY).agg(
        F.array(*map(sum_window_ending_on, range(-1, 7))).alias("totals")
    )


def find_band_increases(totals: DataFrame) -> DataFrame:
    """Return the days in the ``sliding_totals`` output whose band exceeds the previous day's."""
    monday_to_sunday = F.slice("totals", 2, 7)
    daily_totals = totals.select(
        "*", F.posexplode(monday_to_sunday).alias("weekday", "confirmed_7d")
    )
    daily_bands = daily_totals.select(
        *_KEY,
        F.date_add("week", "weekday").alias(DAY),
        "confirmed_7d",
        band(F.get("totals", "weekday")).alias("previous_band"),
        band(F.col("confirmed_7d")).alias("band"),
    )
    return daily_bands.filter(F.col("band") > F.col("previous_band"))


def follow_band_alerts(reports: DataFrame, alerts: DayTable) -> DataStreamWriter:
    """Update the alerts table as reports arrive.

    All alerts for an updated place and week are replaced, so a late report can add, move, correct
    or remove an alert.
    """

    def update_alerts(updates: DataFrame) -> None:
        weeks = alerts.days_in(updates)
        unaffected = null_safe_join(
            alerts.read(weeks), updates.select(*_KEY), _KEY, "left_anti"
        )
        alerts.replace(unaffected.unionByName(find_band_increases(updates)), weeks)

    return foreach_cached_batch(sliding_totals(reports), update_alerts)
