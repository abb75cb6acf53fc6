"""Track the reporting status of each place from deduplicated source records."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from caseatlas.locations import Location, move_all, unique_name
from caseatlas.operators.cleaning import filter_valid_reports
from caseatlas.schema import DAY, PLACE, PLACE_DDL
from caseatlas.sinks.versioned_table import VersionedTable
from caseatlas.sources.files import DATA_FILES, empty_dataframe, read_snapshot

_STATUS_DDL = (
    "records long, first_day date, last_day date, confirmed long, last_confirmed int"
)


class StatusLog:
    """A changelog directory where each batch appends the new status of the places it updated."""

    def __init__(self, spark: SparkSession, root: str | Location):
        self.spark = spark
        self.root = Location(spark, root)
        self.schema = StructType.fromDDL(f"{PLACE_DDL}, {_STATUS_DDL}")
        self._compacted = VersionedTable(spark, self.root / "_compacted", self.schema)
        self._history = self.root / "_history"

    def append(self, updates: DataFrame) -> None:
        updates.write.parquet(str(self.root), mode="append")

    def read(self) -> DataFrame:
        """Return each place's latest status by highest record count, so duplicates are harmless."""
        if not self.root.exists():
            return empty_dataframe(self.spark, self.schema)
        latest_status = F.max(F.struct(*self.schema.names[len(PLACE) :])).alias(
            "newest"
        )
        entries = self._compacted.read().union(
            read_snapshot(self.spark, self.root, self.schema)
        )
        return entries.groupBy(*PLACE).agg(latest_status).select(*PLACE, "newest.*")

    def compact(self) -> None:
        """Compact the log to one row per place so reads don't slow down as batches accumulate.

        Batch files are archived only after publishing, so an interruption just leaves duplicates.
        """
        if batch_files := self.root.names(DATA_FILES):
            self._compacted.publish(self.read())
            archive_dir = (self._history / unique_name()).make()
            move_all((self.root / name, archive_dir / name) for name in batch_files)

    def superseded(self) -> list[Location]:
        """List the directories replaced by compaction. Neither reads nor restarts need them."""
        archive_dirs = [self._history / name for name in self._history.names()]
        return archive_dirs + self._compacted.superseded()


def _deduplicate_by_id(reports: DataFrame) -> DataFrame:
    """Keep the first occurrence of each id, with no state expiry.

    Spark shuffles all duplicates of an id to one task for the state lookup, so each Arrow batch is
    deduplicated first. It is also sorted by place so repeated names compress well in that shuffle.
    """
    sort_keys = [(name, "ascending") for name in (*PLACE, DAY)]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["id"].to_numpy(), return_index=True)
            yield batch.take(first_indices).sort_by(sort_keys)

    return reports.mapInArrow(deduplicate_batches, reports.schema).dropDuplicates(
        ["id"]
    )


def follow_place_status(
    reports: DataFrame, log: StatusLog, compact_every: int = 50
) -> DataStreamWriter:
    """Publish the record count, first and last day, and case counts of each updated place.

    The log is compacted after every ``compact_every`` batches.
    """

    def publish_status(updates: DataFrame, batch_id: int) -> None:
        log.append(updates)
        if (batch_id + 1) % compact_every == 0:
            log.compact()

    # Put the place columns last so values shared by adjacent rows are contiguous in the shuffle.
    records = _deduplicate_by_id(
        filter_valid_reports(reports).select(DAY, "confirmed_change", "id", *PLACE)
    )
    latest_record = F.max(F.struct(DAY, "id", "confirmed_change"))
    status = records.groupBy(*PLACE).agg(
        F.count("*").alias("records"),
        F.min(DAY).alias("first_day"),
        latest_record[DAY].alias("last_day"),
        F.sum("confirmed_change").alias("confirmed"),
        latest_record["confirmed_change"].cast("int").alias("last_confirmed"),
    )
    return status.writeStream.outputMode("update").foreachBatch(publish_status)
