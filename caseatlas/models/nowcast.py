"""Nowcast recent, underreported totals from the upward revisions seen in older snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseatlas.operators.cleaning import filter_valid_reports
from caseatlas.schema import DAY
from caseatlas.session import materialize
from caseatlas.sources.downloads import build_version_history


def estimate_final_totals(
    files: DataFrame, reports: DataFrame, revision_days: int = 7
) -> DataFrame:
    """Scale the latest snapshot's recent country totals by historical revision factors.

    Age is the number of days from the report date to the snapshot's publication date. Totals are
    treated as final from age ``revision_days``. The ``factor`` for an age is the ratio of final
    totals to the totals reported for the same dates at that age.
    """
    snapshots = build_version_history(files).select(
        "file_id",
        F.to_date("modified_at").alias("published"),
        F.isnull("next_at").alias("newest"),
    )
    totals = materialize(
        filter_valid_reports(reports)
        .groupBy("file_id", DAY, "country_region")
        .agg(F.sum("confirmed_change").alias("reported"))
        .join(snapshots, "file_id")
        .withColumn("age", F.datediff("published", DAY))
    )
    latest_totals = totals.filter("newest")
    last_final_date = F.date_sub(
        snapshots.select(F.max("published")).scalar(), revision_days
    )

    # Use a date spine so that dates not yet reported in a snapshot are still included.
    date_spine = snapshots.select(
        "file_id",
        "published",
        F.explode(F.lit(list(range(revision_days)))).alias("age"),
    ).withColumn(DAY, F.date_sub("published", "age"))
    provisional_totals = totals.groupBy("file_id", DAY).agg(
        F.sum("reported").alias("early")
    )
    final_totals = latest_totals.groupBy(DAY).agg(F.sum("reported").alias("final"))
    factors = (
        date_spine.filter(F.col(DAY) <= last_final_date)
        .join(provisional_totals, ["file_id", DAY], "left")
        .join(final_totals, DAY, "left")
        .groupBy("age")
        .agg(F.try_divide(F.sum(F.zeroifnull("final")), F.sum("early")).alias("factor"))
    )

    factor = F.coalesce("factor", F.lit(1.0))
    recent_totals = latest_totals.filter(
        F.col("age").between(0, revision_days - 1)
    ).join(factors, "age", "left")
    estimate = (F.col("reported") * factor).alias("estimate")
    return recent_totals.select(
        DAY, "country_region", "reported", factor.alias("factor"), estimate
    )
