"""Sink queries that each load a full table and read it back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseatlas.days import DATED, DayRange
from caseatlas.defaults import HISTORY, HOME_COUNTRY, RELOAD_START, TODAY
from caseatlas.operators.cleaning import filter_valid_reports
from caseatlas.operators.conform import conform
from caseatlas.operators.filters import for_country, filter_date_range, filter_lookback
from caseatlas.operators.summaries import country_summary
from caseatlas.schema import COUNTRY, DAY, REGIONAL, ServingSchema
from caseatlas.session import materialize, new_workspace
from caseatlas.sinks.database import Database, DatabaseTable
from caseatlas.sinks.day_table import DayTable
from caseatlas.sources.tables import read_table


def _create_table(spark: SparkSession, schema: ServingSchema) -> DatabaseTable:
    """Create an empty table in the configured database, falling back to an embedded one."""
    return DatabaseTable.new(Database.available(spark), schema)


def _build_country_rows(
    spark: SparkSession, data_dir: str, snapshot: str, days: DayRange = DATED
) -> DataFrame:
    totals = country_summary(
        filter_valid_reports(read_table(spark, data_dir, snapshot), days)
    )
    return materialize(conform(totals, COUNTRY).fitting)


def sink_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw snapshot to an empty date-partitioned table with sorted files."""
    reports = read_table(spark, data_dir, "reports")
    table = DayTable(spark, new_workspace(spark) / "reports", reports.schema)
    table.append(reports)
    return table.read()


def sink_replace_partitions(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Load the previous snapshot, then overwrite recent date partitions from the new one."""
    reports = read_table(spark, data_dir, "reports")
    lookback = DayRange.looking_back(today)
    table = DayTable(spark, new_workspace(spark) / "reports", reports.schema)
    table.append(read_table(spark, data_dir, "reports_prior"))
    table.replace(filter_date_range(reports, lookback), lookback)
    return table.read()


def database_append(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Append regional rows to a database table, re-append the lookback range and aggregate by day.

    Demonstrates the duplicates that overlapping loads create when existing rows are not deleted.
    """
    table = _create_table(spark, REGIONAL)
    df = read_table(spark, data_dir, REGIONAL.name).drop("id")
    table.append(df)
    table.append(filter_lookback(df, today))
    return (
        table.read()
        .groupBy(DAY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_distinct("region").alias("regions"),
            F.sum("death").alias("death"),
            F.sum("confirmed").alias("confirmed"),
        )
    )


def database_read(
    spark: SparkSession, data_dir: str, start: date = RELOAD_START, end: date = TODAY
) -> DataFrame:
    """Restore the regional table into a database, preserving ids, and read back a date range."""
    table = _create_table(spark, REGIONAL)
    table.restore(read_table(spark, data_dir, REGIONAL.name))
    return table.read(DayRange(start, end))


def sink_jdbc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the snapshot's country totals to an empty database table."""
    table = _create_table(spark, COUNTRY)
    table.append(_build_country_rows(spark, data_dir, "reports"))
    return table.read().drop("id")


def sink_jdbc_replace_range(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Load the previous snapshot's country totals, then overwrite recent dates from the new one."""
    table = _create_table(spark, COUNTRY)
    lookback = DayRange.looking_back(today)
    table.append(_build_country_rows(spark, data_dir, "reports_prior"))
    table.replace(_build_country_rows(spark, data_dir, "reports", lookback), lookback)
    return table.read().drop("id")


def scan_jdbc(
    spark: SparkSession,
    data_dir: str,
    country: str = HOME_COUNTRY,
    days: DayRange = HISTORY,
) -> DataFrame:
    """Load the country totals, then read one country and date range using predicate pushdown."""
    table = _create_table(spark, COUNTRY)
    table.append(_build_country_rows(spark, data_dir, "reports"))
    return for_country(table.read(days), country).drop("id")
