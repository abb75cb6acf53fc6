"""Transformations on the download log, which has one row per snapshot download."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_complete_downloads(downloads_df: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``modified_at`` for completed downloads with a non-null timestamp."""
    complete_df = downloads_df.filter(F.col("is_complete") & F.isnotnull("modified_at"))
    return complete_df.select("file_id", "modified_at")


def build_version_history(downloads_df: DataFrame) -> DataFrame:
    """Return one download per version, with adjacent timestamps ``previous_at`` and ``next_at``.

    Downloads of the same version are deduplicated by keeping the lowest ``file_id``. The log grows
    by only a row or two per night regardless of snapshot size, so an unpartitioned window is safe.
    """
    window = Window.orderBy("modified_at")
    return (
        filter_complete_downloads(downloads_df)
        .groupBy("modified_at")
        .agg(F.min("file_id").alias("file_id"))
        .withColumn("previous_at", F.lag("modified_at").over(window))
        .withColumn("next_at", F.lead("modified_at").over(window))
    )
