"""Track revisions to the source's measures across snapshots.

``files`` is the download log and ``rows`` holds the downloaded reports, each with a ``file_id``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseatlas.operators.cleaning import filter_valid_reports
from caseatlas.operators.series import run_number, cumulative_window, unbounded_window
from caseatlas.operators.summaries import sum_changes
from caseatlas.schema import DAY, MEASURES, PLACE
from caseatlas.sources.downloads import build_version_history


def figure_history(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the values published for each day and place.

    ``valid_to`` is null for current values. A value that is removed and reappears gets a new row.
    """
    totals = sum_changes(filter_valid_reports(rows), "file_id", DAY, *PLACE).join(
        build_version_history(files), "file_id"
    )
    version_window = Window.partitionBy(DAY, *PLACE).orderBy("modified_at")
    continues_run = F.lag("modified_at").over(version_window) == F.col("previous_at")
    for name in MEASURES:
        continues_run &= F.lag(name).over(version_window) == F.col(name)
    runs = totals.withColumn("run", run_number(continues_run, version_window))
    periods = runs.groupBy(DAY, *PLACE, "run", *MEASURES).agg(
        F.min("modified_at").alias("valid_from"),
        F.max_by("next_at", "modified_at").alias("valid_to"),
    )
    return periods.select(DAY, *PLACE, "valid_from", "valid_to", *MEASURES)


def change_age_distribution(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Summarize changes to case counts by the number of days elapsed since the report date.

    ``covered`` is the fraction of all changes that a refresh lookback of ``age_days`` captures.
    """
    cases = F.col("confirmed_change")
    # Add each report to its own version and subtract it from the next, so the sums are the deltas.
    signed_entries = F.array(
        F.struct(
            F.when(F.isnotnull("previous_at"), F.col("modified_at")).alias("version"),
            cases.alias("cases"),
        ),
        F.struct(F.col("next_at").alias("version"), (-cases).alias("cases")),
    )
    changes = (
        filter_valid_reports(rows)
        .join(build_version_history(files), "file_id")
        .select(DAY, *PLACE, F.inline(signed_entries))
        .filter(F.isnotnull("version"))
        .groupBy(DAY, *PLACE, "version")
        .agg(F.sum("cases").alias("difference"))
        .filter(F.col("difference") != 0)
    )
    histogram = changes.groupBy(
        F.datediff(F.to_date("version"), DAY).alias("age_days")
    ).agg(
        F.count("*").alias("changes"), F.sum(F.abs("difference")).alias("cases_moved")
    )
    # An unpartitioned window is safe here: only one row per age in days remains.
    age_window = Window.orderBy("age_days")
    coverage = F.sum("changes").over(cumulative_window(age_window)) / F.sum(
        "changes"
    ).over(unbounded_window(age_window))
    return histogram.withColumn("covered", coverage)
