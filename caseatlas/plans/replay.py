"""Replay recorded history through the jobs in its original batches.

``files`` is the download log and ``rows`` holds the downloaded records. Runs share state only
through storage.
"""

from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseatlas.days import DayRange
from caseatlas.locations import Location
from caseatlas.operators.summaries import country_summary
from caseatlas.plans.ingest import TAKEN, Download, SnapshotStore
from caseatlas.plans.refresh import refresh_daily
from caseatlas.session import ScratchSpace, overridden
from caseatlas.sinks.day_table import DayTable
from caseatlas.sources.files import empty_dataframe, read_snapshot

_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "100"}


def _write_partitioned(
    df: DataFrame, column_name: str, key: Column, root: Location
) -> None:
    """Write ``df`` partitioned by ``key`` into ``column_name=KEY`` directories, in a single scan.

    Concurrent writers let each task keep one file open per key instead of sorting its input. A task
    falls back to sorting its remaining rows only if it has more keys than the writer limit.
    """
    with overridden(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        df.withColumn(column_name, key).write.partitionBy(column_name).parquet(
            str(root)
        )


def land_downloads(
    files: DataFrame, rows: DataFrame, landing: Location
) -> Iterator[tuple[date, Download]]:
    """Write each download under ``landing`` and yield ``(run_date, download)`` pairs in order."""
    _write_partitioned(rows, "download", F.col("file_id"), landing)
    # Safe to collect: the log has one row per run, and the runs execute sequentially.
    for file in files.orderBy("checked_at", "file_id").collect():
        folder = landing / f"download={file.file_id}"
        if not folder.exists():
            empty_dataframe(rows.sparkSession, rows.schema).write.parquet(str(folder))
        download = Download(folder, file.modified_at, file.is_complete, file.file_id)
        yield file.checked_at.date(), download


def replay_ingests(files: DataFrame, rows: DataFrame, root: Location) -> DataFrame:
    """Replay ingestion and return each download's decision and the resulting snapshot's stats."""
    spark = rows.sparkSession
    log, stats = [], (0, 0)
    for _, download in land_downloads(files, rows, root / "landing"):
        store = SnapshotStore(spark, root / "source")
        decision = store.ingest_if_newer(download)
        if decision == TAKEN:
            stats = (
                store.read()
                .agg(F.count("*"), F.zeroifnull(F.sum("confirmed_change")))
                .first()
            )
        log.append((download.file_id, decision, store.file_id(), *stats))
    return spark.createDataFrame(
        log,
        "file_id long, decision string, held_file_id long, held_rows long, held_confirmed long",
    )


def replay_nights(files: DataFrame, rows: DataFrame, root: Location) -> DayTable:
    """Replay each nightly run: ingest if newer, then refresh the daily table and country totals.

    Returns the totals table. ``file_id`` is propagated through the daily table, so each total can
    be traced to its source snapshot. The first complete snapshot is ingested regardless of age, and
    missed runs are not backfilled.
    """
    spark = rows.sparkSession
    schema = country_summary(rows, "file_id").schema
    totals = DayTable(spark, root / "country_totals", schema, sort_by=["country"])
    daily = DayTable(spark, root / "daily", rows.schema)
    for run_date, download in land_downloads(files, rows, root / "landing"):
        store = SnapshotStore(spark, root / "source", first_mark=datetime.min)
        store.ingest_if_newer(download)
        if store.exists():
            refresh_range = DayRange.looking_back(run_date)
            refresh_daily(store.read(), daily, refresh_range)
            totals.replace(
                country_summary(daily.read(refresh_range), "file_id"), refresh_range
            )
    return totals


def delivery_month() -> Column:
    """Return the first day of the calendar month in which a report was loaded."""
    return F.trunc(F.to_date("load_time"), "month").alias("month")


def split_by_load_month(reports: DataFrame) -> Iterator[DataFrame]:
    """Split reports into batches by ``load_time`` month in one scan; nulls form their own batch.

    Batches are backed by temporary files and are readable only until the iterator is exhausted.
    """
    with ScratchSpace(reports.sparkSession) as scratch:
        _write_partitioned(reports, "delivery", delivery_month(), scratch.folder)
        for partition in scratch.folder.names("delivery=*"):
            yield read_snapshot(
                reports.sparkSession, scratch.folder / partition, reports.schema
            )
