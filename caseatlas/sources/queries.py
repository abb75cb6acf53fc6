"""File scan queries that each read a full table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseatlas.defaults import MONTH_START
from caseatlas.operators.filters import since
from caseatlas.plans.ingest import SnapshotStore
from caseatlas.schema import DAY, require_report_columns
from caseatlas.session import new_workspace
from caseatlas.sinks.day_table import DayTable
from caseatlas.sources.files import read_partitioned, read_snapshot
from caseatlas.sources.tables import read_table, table_path


def scan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot with its inferred schema and validate that required columns exist."""
    return require_report_columns(read_snapshot(spark, table_path(data_dir, "reports")))


def scan_modified_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each snapshot to a landing directory and ingest files newer than the watermark."""
    workspace = new_workspace(spark)
    landing_dir = workspace / "landing"
    store = SnapshotStore(spark, workspace / "source")
    for name in ("reports_prior", "reports"):
        read_table(spark, data_dir, name).write.parquet(str(landing_dir), mode="append")
        store.take_new_files(landing_dir)
    return store.read()


def scan_partitioned(
    spark: SparkSession, data_dir: str, start: date = MONTH_START
) -> DataFrame:
    """Write the snapshot partitioned by date, then read from ``start`` using partition pruning."""
    reports = scan_snapshot(spark, data_dir)
    root = new_workspace(spark) / "reports"
    DayTable(spark, root).append(reports)
    partitioned_df = read_partitioned(spark, root, [DAY], reports.schema)
    return since(partitioned_df, start).select(*reports.columns)
