"""Streaming jobs that maintain totals and rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from caseatlas.functions.dates import week_start
from caseatlas.functions.places import place_label
from caseatlas.locations import Location
from caseatlas.operators.cleaning import filter_valid_reports
from caseatlas.operators.joins import upsert
from caseatlas.operators.ranking import TABLE_ROWS, descending_order, top_k_per_group
from caseatlas.operators.summaries import country_summary
from caseatlas.schema import DAY
from caseatlas.sinks.day_table import DayTable
from caseatlas.sinks.versioned_table import VersionedTable
from caseatlas.sources.downloads import filter_complete_downloads
from caseatlas.streaming.runner import foreach_cached_batch

_TOTALS_DDL = f"{DAY} date, country string, death long, confirmed long"


def country_totals_table(spark: SparkSession, root: str | Location) -> DayTable:
    """Open the daily country totals table, partitioned by week because each day has few rows."""
    schema = StructType.fromDDL(f"{_TOTALS_DDL}, week date")
    return DayTable(spark, root, schema, key="week", sort_by=[DAY, "country"])


def follow_country_totals(reports: DataFrame, totals: DayTable) -> DataStreamWriter:
    """Upsert totals by day and country, rewriting only the affected week partitions.

    Spark keeps the sums in state and emits full totals, not deltas, so retries are idempotent.
    """

    def upsert_batch(updates: DataFrame) -> None:
        weeks = totals.days_in(updates)
        totals.replace(upsert(totals.read(weeks), updates, [DAY, "country"]), weeks)

    running_totals = country_summary(filter_valid_reports(reports))
    return foreach_cached_batch(
        running_totals.withColumn("week", week_start(DAY)), upsert_batch
    )


def ranking_table(spark: SparkSession, root: str | Location) -> VersionedTable:
    schema = StructType.fromDDL("week date, rank int, region string, metric long")
    return VersionedTable(spark, root, schema)


def follow_top_regions(
    reports: DataFrame, ranking: VersionedTable, k: int = TABLE_ROWS
) -> DataStreamWriter:
    """Publish the top ``k`` regions by case count for every week after each batch.

    Totals never decrease, so a region can only enter the top ``k`` in a batch that updates it. It
    is therefore enough to rank the published rows together with the updated totals.
    """

    def publish_ranking(updates: DataFrame) -> None:
        candidates = ranking.read().drop("rank").unionByName(updates)
        latest_totals = candidates.groupBy("week", "region").agg(
            F.max("metric").alias("metric")
        )
        ranked = top_k_per_group(latest_totals, ["week"], descending_order(), k)
        ranking.publish(ranked.select(*ranking.schema.names))

    keys = week_start(DAY).alias("week"), place_label().alias("region")
    running_totals = (
        filter_valid_reports(reports)
        .groupBy(*keys)
        .agg(F.sum("confirmed_change").alias("metric"))
    )
    return foreach_cached_batch(running_totals, publish_ranking)


def snapshot_totals_table(spark: SparkSession, root: str | Location) -> VersionedTable:
    return VersionedTable(
        spark, root, StructType.fromDDL(f"{_TOTALS_DDL}, file_id long")
    )


def follow_snapshots(
    rows: DataFrame, files: DataFrame, totals: VersionedTable
) -> DataStreamWriter:
    """Publish country totals from the latest complete snapshot received, never mixing snapshots.

    A snapshot must arrive in a single batch: move its whole directory into the input directory,
    and don't limit the batch size. ``files`` is the download log. The published snapshot's
    ``file_id`` is stored in the table's metadata.
    """

    def publish_if_newer(batch_df: DataFrame, _batch_id: int) -> None:
        current_file_id = totals.notes().get("file_id")
        complete_files = filter_complete_downloads(files)
        new_files = complete_files.join(
            batch_df.select("file_id").distinct(), "file_id"
        )
        candidates = new_files.unionByName(
            complete_files.filter(F.col("file_id") == F.lit(current_file_id))
        )
        latest = candidates.orderBy(F.desc("modified_at"), "file_id").first()
        if latest is not None and latest.file_id != current_file_id:
            snapshot = batch_df.filter(F.col("file_id") == latest.file_id)
            totals.publish(
                country_summary(filter_valid_reports(snapshot), "file_id"),
                file_id=latest.file_id,
            )

    return rows.writeStream.foreachBatch(publish_if_newer)
