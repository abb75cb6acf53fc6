"""Segment each place's case curve into epidemic waves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseatlas.days import DayRange
from caseatlas.operators.cleaning import filter_valid_reports
from caseatlas.operators.series import partitioned_case_series, array_median, day_window
from caseatlas.schema import DAY, PLACE


def find_waves(
    reports: DataFrame,
    days: DayRange,
    ratio: float = 2.0,
    margin: float = 3.0,
    min_days: int = 5,
) -> DataFrame:
    """Return one row per place and wave, numbered from 1, with its start, peak and end report dates.

    A trough ends a wave if the smoothed curve reaches ``trough * ratio + margin`` both before and
    after it. ``margin`` is in cases per day and filters out noise in small places. A place's waves
    cover all its cases. A place has no waves if it never reaches ``margin`` or reported on fewer
    than ``min_days`` days, as is typical of a misspelt name.

    ``peak_level`` is in cases per day. A wave has ``subsided`` if its peak exceeds its final level
    by the same criterion.
    """

    def exceeds_threshold(high: Column, low: Column) -> Column:
        return high >= low * ratio + margin

    def build_state(peak: Column, trough: Column, end_dates: Column) -> Column:
        return F.struct(
            peak.alias("peak"), trough.alias("trough"), end_dates.alias("ends")
        )

    def update_state(state: Column, point: Column) -> Column:
        """Track the current peak and the trough after it, and start a new wave on a rebound."""
        trough_level = state.trough.level
        is_new_wave = exceeds_threshold(state.peak, trough_level) & exceeds_threshold(
            point.level, trough_level
        )
        return (
            F.when(
                is_new_wave,
                build_state(
                    point.level, point, F.array_append(state.ends, state.trough[DAY])
                ),
            )
            .when(point.level > state.peak, build_state(point.level, point, state.ends))
            .when(
                point.level <= trough_level, build_state(state.peak, point, state.ends)
            )
            .otherwise(state)
        )

    # Each curve has one entry per day, so the date range bounds its size.
    curve = F.sort_array(F.collect_list(F.struct(DAY, "level", "confirmed"))).alias(
        "curve"
    )
    curves = (
        _with_smoothed_level(
            partitioned_case_series(filter_valid_reports(reports, days))
        )
        .groupBy(*PLACE)
        .agg(curve)
    )
    first_point = F.col("curve")[0]
    initial_state = build_state(
        first_point.level, first_point, F.array().cast("array<date>")
    )
    wave_number = F.size(F.filter("ends", lambda end_date: end_date < F.col(DAY))) + 1
    waves = (
        curves.filter(F.size("curve") >= min_days)
        .withColumn("ends", F.aggregate("curve", initial_state, update_state).ends)
        .select(*PLACE, "ends", F.inline("curve"))
        .groupBy(*PLACE, wave_number.alias("wave"))
        .agg(
            F.min(DAY).alias("start_day"),
            F.min(F.struct(-F.col("level"), DAY))[DAY].alias("peak_day"),
            F.max(DAY).alias("end_day"),
            F.max("level").alias("peak_level"),
            F.sum("confirmed").alias("confirmed"),
            exceeds_threshold(F.max("level"), F.max_by("level", DAY)).alias("subsided"),
        )
    )
    return waves.filter(F.col("peak_level") >= margin)


def _with_smoothed_level(series: DataFrame) -> DataFrame:
    """Add ``level``: daily cases smoothed to remove weekly seasonality and reporting anomalies.

    Each report is averaged over the days since the previous one. A centred weekly median then
    removes backlog spikes and data errors, and a centred weekly mean smooths the remaining steps.
    """
    centred_week = day_window().rangeBetween(-3, 3)
    covered_days = F.coalesce(F.datediff(DAY, F.lag(DAY).over(day_window())), F.lit(1))
    return (
        series.withColumn("rate", F.col("confirmed") / covered_days)
        .withColumn("rates", F.collect_list("rate").over(centred_week))
        .withColumn("typical", array_median(F.col("rates")))
        .withColumn("level", F.avg("typical").over(centred_week))
    )
