"""End-to-end runs of each batch job against the tables in a data directory.

Each call writes its tables to a new workspace in the shared directory, then reads back and returns
the result.
"""

import warnings
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseatlas.days import ALL_DAYS, DATED, DayRange
from caseatlas.defaults import (
    FIRST_DAY,
    HOME_COUNTRY,
    MONTH_START,
    RELOAD_DAY,
    RELOAD_START,
    TODAY,
)
from caseatlas.functions.places import place_label
from caseatlas.locations import unique_name
from caseatlas.operators.cleaning import clean
from caseatlas.operators.summaries import country_summary, day_totals, regional_summary
from caseatlas.plans import maintenance, replay
from caseatlas.schema import (
    COUNTRY,
    DAY,
    MEASURE_OF_CHANGE,
    MEASURES,
    POSITION,
    REGIONAL,
    ServingSchema,
)
from caseatlas.session import new_workspace, is_local_mode, run_concurrently
from caseatlas.sinks.database import URL_SETTING, Database, DatabaseTable
from caseatlas.sinks.day_table import DayTable
from caseatlas.sinks.versioned_table import VersionedTable, published
from caseatlas.sources.files import read_snapshot
from caseatlas.sources.tables import read_downloads, read_table, table_path

# A country name containing a single quote.
_COUNTRY_WITH_QUOTE = "Côte d'Ysmaré"


def _read_named_snapshot(
    spark: SparkSession, data_dir: str, name: str = "reports"
) -> DataFrame:
    return read_snapshot(spark, table_path(data_dir, name))


def job_ingest_if_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged downloads in order, returning each ingest status and resulting store state."""
    return replay.replay_ingests(*read_downloads(spark, data_dir), new_workspace(spark))


def job_nightly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged nightly run (ingest if newer, then refresh) and return country totals."""
    return replay.replay_nights(
        *read_downloads(spark, data_dir), new_workspace(spark)
    ).read()


def daily_append_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append reports in batches by load month, compact, and count rows and files per day."""
    snapshot = _read_named_snapshot(spark, data_dir)
    daily_table = DayTable(spark, new_workspace(spark) / "daily", snapshot.schema)
    for batch in replay.split_by_load_month(snapshot):
        daily_table.append(clean(batch))
    daily_table.compact()
    # Wrap in a struct so that count_distinct includes the batch with a null month.
    batch_count = F.count_distinct(F.struct(replay.delivery_month()))
    totals = day_totals(daily_table.read(), batch_count.alias("deliveries"))
    return totals.join(
        daily_table.files().groupBy(DAY).agg(F.count("*").alias("file_count")), DAY
    )


def country_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshot's country totals into the existing table, keyed by day and country."""
    table = VersionedTable(spark, new_workspace(spark) / COUNTRY.name)
    table.publish(read_table(spark, data_dir, COUNTRY.name))
    maintenance.upsert_country_totals(_read_named_snapshot(spark, data_dir), table)
    return table.read()


def regional_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the regional table to remove duplicates caused by overlapping loads."""
    regional = read_table(spark, data_dir, REGIONAL.name)
    return published(maintenance.deduplicate_regional(regional), REGIONAL.name)
