"""Replay a full source table through each streaming job, restarting between batches.

Each function returns the job's target table after all input has been processed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseatlas.days import DayRange
from caseatlas.defaults import FIRST_DAY
from caseatlas.session import new_workspace
from caseatlas.sinks.day_table import DayTable
from caseatlas.sources.tables import read_downloads, read_table
from caseatlas.streaming.jobs import JOBS
from caseatlas.streaming.replay import replay
from caseatlas.streaming.reports import LATEST_COLUMNS, follow_daily
from caseatlas.streaming.totals import follow_snapshots, snapshot_totals_table


def _replay_and_read_table(
    spark: SparkSession, data_dir: str, job_name: str
) -> DataFrame:
    job = JOBS[job_name]
    workspace = new_workspace(spark)
    table = job.open_table(spark, workspace / job_name)
    reports = read_table(spark, data_dir, "reports").select(*LATEST_COLUMNS)
    replay(reports, lambda stream: job.follow(stream, table), workspace)
    return table.read()


def stream_daily(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY
) -> DataFrame:
    """Return the daily table, loaded from incoming files with exactly-once semantics."""
    reports = read_table(spark, data_dir, "reports")
    workspace = new_workspace(spark)
    daily = DayTable(spark, workspace / "daily", reports.schema)
    replay(
        reports, lambda stream: follow_daily(stream, daily, DayRange(start)), workspace
    )
    return daily.read()


def stream_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report per place and day, accounting for resends and corrections."""
    return _replay_and_read_table(spark, data_dir, "latest-reports").drop("load_time")


def stream_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily country totals, including updates to past days from late reports."""
    return _replay_and_read_table(spark, data_dir, "country-totals").drop("week")


def stream_top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten regions by case count, republished after every batch."""
    return _replay_and_read_table(spark, data_dir, "top-regions")


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a place's seven-day case total moved into a higher map band."""
    return _replay_and_read_table(spark, data_dir, "band-alerts").drop("week")


def stream_place_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's first and latest report and case total, ignoring duplicate records."""
    return _replay_and_read_table(spark, data_dir, "place-status")


def stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country totals for the latest complete snapshot, regardless of arrival order."""
    (files, rows), workspace = read_downloads(spark, data_dir), new_workspace(spark)
    table = snapshot_totals_table(spark, workspace / "country_totals")
    replay(
        rows,
        lambda stream: follow_snapshots(stream, files, table),
        workspace,
        "file_id",
    )
    return table.read()
