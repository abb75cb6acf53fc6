"""Window functions for daily time series.

These expect one row per key and day. Aggregate first, so that the size of a window partition is
bounded by the number of days rather than the number of reports for the key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caseatlas.operators.summaries import daily_cases
from caseatlas.schema import DAY, PLACE
from caseatlas.session import estimate_num_partitions


def partitioned_case_series(reports: DataFrame) -> DataFrame:
    """Return ``daily_cases`` partitioned by place, with the partition count scaled to the input.

    Counts the reports eagerly, since their compressed size is a poor estimate of the memory needed
    to aggregate and sort. Each input partition is pre-aggregated separately, so that a heavily
    skewed place is spread across tasks.
    """
    num_partitions = estimate_num_partitions(reports.sparkSession, reports.count())
    subtotals = (
        reports.select(
            *PLACE, DAY, "confirmed_change", F.spark_partition_id().alias("origin")
        )
        .repartition(num_partitions, *PLACE, "origin")
        .groupBy(*PLACE, DAY, "origin")
        .agg(F.sum("confirmed_change").alias("confirmed_change"))
    )
    return daily_cases(subtotals.repartition(num_partitions, *PLACE))


def day_window(keys: Sequence[str] = PLACE, date_col: str = DAY) -> WindowSpec:
    """Return a per-key window ordered by date, where ``rangeBetween`` counts calendar days."""
    return Window.partitionBy(*keys).orderBy(F.unix_date(date_col))


def value_at_day_offset(column: str, days: int, window: WindowSpec) -> Column:
    """Return the column's value exactly ``days`` later in a ``day_window``, or null if missing."""
    return F.first(column).over(window.rangeBetween(days, days))


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def run_number(continues_run: Column, window: WindowSpec) -> Column:
    """Number the runs in an ordered window. A new run starts unless ``continues_run`` is true."""
    return F.sum(F.when(continues_run, 0).otherwise(1)).over(cumulative_window(window))


def array_median(values: Column) -> Column:
    """Return the exact median of a short array, such as the values in a window of a few days."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower, upper = (
        F.get(sorted_values, F.shiftright(index, 1)) for index in (size - 1, size)
    )
    return (lower + upper) / 2


def with_dates(
    ranges: DataFrame, start: Column, end: Column, dates_df: DataFrame
) -> DataFrame:
    """Add a ``dates`` array of the dates in single-column ``dates_df`` from ``start`` to ``end``.

    Unlike a full date sequence, it stays small even if a range or mistyped date is centuries off.
    """
    distinct_dates = dates_df.select(F.collect_set(*dates_df.columns)).scalar()
    dates_in_range = F.filter("dates", lambda date: date.between(start, end))
    return ranges.withColumn("dates", distinct_dates).withColumn(
        "dates", dates_in_range
    )


def fill_missing_days(
    series: DataFrame,
    keys: Sequence[str],
    measure: str,
    max_fill_days: int | None = None,
) -> DataFrame:
    """Fill missing days with a ``measure`` of 0. ``reported`` is true on the original rows.

    By default, fills the gaps between each key's first and last row. With ``max_fill_days``, fills
    up to that many days after every row instead, as needed for a trailing window.
    """
    gap_end = F.date_sub(F.lead(DAY).over(day_window(keys)), 1)
    if max_fill_days is None:
        fill_end = F.coalesce(gap_end, DAY)
    else:
        fill_end = F.least(gap_end, F.date_add(DAY, max_fill_days))
    filled = series.withColumn("until", fill_end).select(
        *keys, measure, F.posexplode(F.sequence(DAY, "until")).alias("days_after", DAY)
    )
    is_reported = F.col("days_after") == 0
    return filled.select(
        *keys,
        DAY,
        is_reported.alias("reported"),
        F.when(is_reported, F.col(measure)).otherwise(0).alias(measure),
    )
