"""Streaming jobs that maintain the report tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from caseatlas.days import DATED, DayRange
from caseatlas.locations import Location
from caseatlas.operators.cleaning import clean
from caseatlas.operators.filters import drop_totals, filter_not_null
from caseatlas.operators.records import latest_reports
from caseatlas.schema import CHANGES, DAY, FEED_SCHEMA, PLACE, require_report_columns
from caseatlas.sinks.day_table import DayTable
from caseatlas.streaming.runner import foreach_cached_batch

LATEST_COLUMNS = (DAY, *PLACE, "id", *CHANGES, "load_time")


def follow_daily(
    reports: DataFrame, daily: DayTable, days: DayRange = DATED
) -> DataStreamWriter:
    """Append cleaned reports to the daily table with exactly-once semantics.

    Each batch is committed under its batch id and the checkpoint's query id, and is skipped if
    replayed. Including the query id prevents collisions between batches of different checkpoints.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not query_id:
            raise RuntimeError(
                "Spark did not say which streaming query this batch belongs to"
            )
        daily.append(batch_df, load_id=f"stream_{query_id}_{batch_id}")

    return clean(require_report_columns(reports), days).writeStream.foreachBatch(
        append_batch
    )


def latest_table(spark: SparkSession, root: str | Location) -> DayTable:
    """Open the latest-reports table, which stores ``id`` and ``load_time`` to order versions."""
    return DayTable(
        spark, root, StructType([FEED_SCHEMA[name] for name in LATEST_COLUMNS])
    )


def follow_latest_reports(reports: DataFrame, latest: DayTable) -> DataStreamWriter:
    """Upsert the latest report per day and place, preserving null and negative changes.

    The table itself serves as state. Incoming rows are deduplicated against stored rows for the
    same days, so out-of-order or repeated delivery never replaces a newer record with an older one.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        days = latest.days_in(batch_df)
        merged = latest_reports(latest.read(days).unionByName(batch_df), *CHANGES)
        # Stored plus incoming rows bound each day's size. An exact count would run the merge twice.
        latest.replace(merged, days, at_most=latest.capacity(days) + days)

    return foreach_cached_batch(
        drop_totals(filter_not_null(reports, DAY)).select(*LATEST_COLUMNS), upsert_batch
    )
