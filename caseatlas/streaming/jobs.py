"""Registry of report streaming jobs by name. Each job stores its table in a single directory."""

from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from caseatlas.locations import Location
from caseatlas.sinks.day_table import DayTable
from caseatlas.streaming import alerts, reports, status, totals


class StreamJob(NamedTuple):
    """The functions that open a job's target table and build its stream writer."""

    open_table: Callable[[SparkSession, str | Location], Any]
    follow: Callable[[DataFrame, Any], DataStreamWriter]


JOBS = {
    "daily": StreamJob(DayTable, reports.follow_daily),
    "latest-reports": StreamJob(reports.latest_table, reports.follow_latest_reports),
    "country-totals": StreamJob(
        totals.country_totals_table, totals.follow_country_totals
    ),
    "top-regions": StreamJob(totals.ranking_table, totals.follow_top_regions),
    "band-alerts": StreamJob(alerts.alert_table, alerts.follow_band_alerts),
    "place-status": StreamJob(status.StatusLog, status.follow_place_status),
}
