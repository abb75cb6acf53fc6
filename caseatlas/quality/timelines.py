"""Time series checks and repairs for each place's reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseatlas.days import DayRange
from caseatlas.functions.dates import day_literal
from caseatlas.operators.cleaning import filter_valid_reports
from caseatlas.operators.filters import drop_totals, filter_date_range, filter_not_null
from caseatlas.operators.records import latest_reports
from caseatlas.operators.series import (
    partitioned_case_series,
    array_median,
    day_window,
    cumulative_window,
    unbounded_window,
)
from caseatlas.schema import DAY, PLACE


def find_gaps(reports: DataFrame, days: DayRange) -> DataFrame:
    """Find date ranges with no report, from each place's first report to the end of ``days``.

    A gap is ``ongoing`` if it extends to the last day, meaning the place has stopped reporting.
    """
    end_date = day_literal(days.last)
    report_dates = (
        filter_not_null(filter_date_range(reports, days), "country_region")
        .select(*PLACE, DAY)
        .distinct()
    )
    gaps = report_dates.select(
        *PLACE,
        F.date_add(DAY, 1).alias("gap_start"),
        F.coalesce(F.date_sub(F.lead(DAY).over(day_window()), 1), end_date).alias(
            "gap_end"
        ),
    )
    return gaps.filter(F.col("gap_start") <= F.col("gap_end")).withColumns(
        {
            "days": F.datediff("gap_end", "gap_start") + 1,
            "ongoing": F.col("gap_end") == end_date,
        }
    )


def find_total_mismatches(reports: DataFrame) -> DataFrame:
    """Find days where a place's reported change differs from the delta of its cumulative total."""
    dated_reports = filter_not_null(reports, DAY, "country_region")
    total = F.col("confirmed_total").cast("long")
    deltas = latest_reports(
        dated_reports, "confirmed_change", "confirmed_total"
    ).select(
        *PLACE,
        DAY,
        F.lag(DAY).over(day_window()).alias("previous_day"),
        "confirmed_change",
        (total - F.lag(total).over(day_window())).alias("implied_change"),
    )
    return deltas.filter(F.col("implied_change") != F.col("confirmed_change"))


def apply_corrections(reports: DataFrame) -> DataFrame:
    """Deduct each negative correction from the immediately preceding days instead of dropping it.

    ``adjusted`` is non-negative and sums to the place's net total. It is the daily delta of the
    highest non-decreasing curve that never exceeds the place's running total.
    """
    daily = partitioned_case_series(
        drop_totals(filter_not_null(reports, DAY, "confirmed_change"))
    )
    return with_adjusted_cases(daily.withColumnRenamed("confirmed", "reported"))


def with_adjusted_cases(days: DataFrame) -> DataFrame:
    """Add ``adjusted`` (see ``apply_corrections``), given one ``reported`` per place and day."""
    # Order every window by descending date, so there is only one sort and no shrinking frames.
    desc_window = Window.partitionBy(*PLACE).orderBy(F.desc(DAY))
    later_cases = F.sum("reported").over(cumulative_window(desc_window)) - F.col(
        "reported"
    )
    return (
        days.withColumn(
            "running",
            F.sum("reported").over(unbounded_window(desc_window)) - later_cases,
        )
        .withColumn(
            "curve",
            F.greatest(F.min("running").over(cumulative_window(desc_window)), F.lit(0)),
        )
        .withColumn(
            "adjusted", F.col("curve") - F.lead("curve", default=0).over(desc_window)
        )
        .drop("running", "curve")
    )


def find_spikes(
    reports: DataFrame,
    baseline_days: int = 14,
    min_baseline_days: int = 7,
    min_cases: int = 100,
    factor: float = 5,
) -> DataFrame:
    """Find days with cases above ``factor`` times the place's trailing median of reported days."""
    prior_cases = F.collect_list("confirmed").over(
        day_window().rangeBetween(-baseline_days, -1)
    )
    candidates = (
        partitioned_case_series(filter_valid_reports(reports))
        .withColumn("before", prior_cases)
        .filter(
            (F.col("confirmed") >= min_cases) & (F.size("before") >= min_baseline_days)
        )
    )
    with_baseline = candidates.select(
        *PLACE, DAY, "confirmed", array_median(F.col("before")).alias("baseline")
    )
    return with_baseline.filter(F.col("confirmed") > F.col("baseline") * factor)


def spread_over_gaps(reports: DataFrame, days: DayRange) -> DataFrame:
    """Distribute each report's cases evenly over the days since the place's previous report.

    This makes places that report weekly or after a gap comparable with those that report daily.
    ``spread`` values are integers that sum to the reported count; the remainder goes to later days.
    """
    days_covered = F.coalesce(F.datediff(DAY, F.lag(DAY).over(day_window())), F.lit(1))
    days_before = F.col("days_before")
    cases = F.col("confirmed")
    remainder_share = (days_before < cases % F.col("covered")).cast("long")
    return (
        partitioned_case_series(filter_valid_reports(reports, days))
        .withColumn("covered", days_covered)
        .withColumn(
            "days_before", F.explode(F.sequence(F.lit(0), F.col("covered") - 1))
        )
        .select(
            *PLACE,
            F.date_sub(DAY, days_before).alias(DAY),
            F.when(days_before == 0, cases).alias("reported"),
            (F.expr("confirmed div covered") + remainder_share).alias("spread"),
        )
    )
