"""Deduplicate source records by place and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseatlas.schema import DAY, PLACE


def latest_record(*columns: str) -> Column:
    """Aggregate to a struct of ``load_time``, ``id`` and ``columns`` from the last record loaded.

    A null ``load_time`` sorts earliest, and ties are broken by the highest id.
    """
    return F.max(F.struct("load_time", "id", *columns))


def latest_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each day and place, with the given columns."""
    latest = reports.groupBy(DAY, *PLACE).agg(latest_record(*columns).alias("latest"))
    return latest.select(DAY, *PLACE, "latest.*")
