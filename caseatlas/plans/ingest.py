"""Ingest snapshots from the landing directory only if they are newer than the stored snapshot."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseatlas.days import DayRange
from caseatlas.functions.dates import format_day
from caseatlas.locations import Location
from caseatlas.operators.filters import filter_date_range
from caseatlas.quality.differences import find_days_with_row_loss
from caseatlas.schema import DAY, REPORT_SCHEMA, require_report_columns
from caseatlas.sinks.versioned_table import VersionedTable
from caseatlas.sources.files import (
    EPOCH,
    modification_time,
    read_if_modified,
    read_snapshot,
)

TAKEN = "taken"
SKIPPED = "skipped"
FAILED = "failed"


class SnapshotRejectedError(RuntimeError):
    """Raised when a newer snapshot exceeds the row loss limit. The stored snapshot is unchanged."""


@dataclass(frozen=True)
class Download:
    """A snapshot in the landing directory. ``modified_at`` is its source timestamp in UTC."""

    path: str | Location
    modified_at: datetime | None
    is_complete: bool = True
    file_id: int | None = None


class SnapshotStore:
    """Stores the current source snapshot for the load jobs, along with its high-water mark.

    Each snapshot contains the full history, so ingestion always overwrites and never appends.
    The high-water mark is committed by the same rename that publishes the snapshot, so it cannot
    advance after a failed copy, and it persists across restarts.
    """

    def __init__(
        self, spark: SparkSession, root: str | Location, first_mark: datetime = EPOCH
    ):
        self._table = VersionedTable(spark, root)
        self._first_mark = first_mark

    def exists(self) -> bool:
        return self._table.version() > 0

    def mark(self) -> datetime:
        modified_at = self._table.notes().get("modified_at")
        return datetime.fromisoformat(modified_at) if modified_at else self._first_mark

    def file_id(self) -> int | None:
        return self._table.notes().get("file_id")

    def read(self) -> DataFrame:
        return self._table.read()

    def ingest_if_newer(
        self, download: Download, max_loss_percent: float | None = None
    ) -> str:
        """Ingest the download if it is complete and strictly newer, and return the status.

        If ``max_loss_percent`` is set, raise ``SnapshotRejectedError`` when the row loss for any
        day up to the high-water mark exceeds it. Later dates are typos and may be dropped.
        """
        if download.modified_at is None or download.modified_at <= self.mark():
            return SKIPPED
        if not download.is_complete:
            return FAILED
        snapshot = require_report_columns(
            read_snapshot(self._table.spark, download.path)
        )
        if max_loss_percent is not None and self.exists():
            existing = filter_date_range(self.read(), DayRange(last=self.mark().date()))
            row_loss_days = find_days_with_row_loss(
                existing, snapshot, max_loss_percent
            ).select(format_day(F.col(DAY)))
            if days := sorted(day for (day,) in row_loss_days.collect()):
                raise SnapshotRejectedError(
                    f"the snapshot has lost rows of {', '.join(days)}"
                )
        self._table.publish(
            snapshot,
            modified_at=download.modified_at.isoformat(),
            file_id=download.file_id,
        )
        return TAKEN

    def take_new_files(self, landing_dir: str | Location) -> str:
        """Ingest files modified after the high-water mark, and advance it to the latest timestamp.

        Use this when ``landing_dir`` retains files from earlier snapshots alongside new ones.
        """
        spark = self._table.spark
        high_water_mark = self.mark()
        latest_mtime = modification_time(spark, landing_dir)
        if latest_mtime is None or latest_mtime <= high_water_mark:
            return SKIPPED
        snapshot = read_if_modified(spark, landing_dir, REPORT_SCHEMA, high_water_mark)
        self._table.publish(snapshot, modified_at=latest_mtime.isoformat())
        return TAKEN
