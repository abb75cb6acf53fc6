"""Weekly map aggregations over the full history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseatlas.functions.bands import THRESHOLDS, band
from caseatlas.functions.dates import week_start
from caseatlas.functions.places import place_label
from caseatlas.functions.positions import is_mappable
from caseatlas.operators.cleaning import clean
from caseatlas.operators.series import value_at_day_offset, day_window
from caseatlas.operators.summaries import sum_changes, sum_measures
from caseatlas.schema import DAY, MEASURES, POINT, POSITION

# Grid cell size in degrees per zoom level, from coarsest to finest.
CELL_DEGREES = (8.0, 2.0, 0.5, 0.125)

# Sentinel band for a point with no rows in a given week.
ABSENT_BAND = -1


def build_weekly_frames(reports: DataFrame) -> DataFrame:
    """Build weekly case and death map points from raw reports. Zero totals get a null band."""
    week = week_start(DAY).alias("week")
    region = place_label().alias("region")
    points = sum_changes(clean(reports), week, region, *POSITION)
    band_cols = (
        F.when(F.col(name) != 0, band(F.col(name), THRESHOLDS[name])).alias(
            f"{name}_band"
        )
        for name in MEASURES
    )
    nonzero_points = points.filter((F.col("confirmed") != 0) | (F.col("death") != 0))
    return nonzero_points.select("week", *POINT, *MEASURES, *band_cols)


def count_band_transitions(regional: DataFrame) -> DataFrame:
    """Count points per week-over-week case band transition, omitting weeks with no data."""
    weekly = sum_measures(regional, week_start(DAY).alias("week"), *POINT)
    point_window = day_window(POINT, "week")
    banded = weekly.withColumn("band", band(F.col("confirmed"))).select(
        "week",
        "band",
        value_at_day_offset("band", -7, point_window).alias("band_before"),
        value_at_day_offset("band", 7, point_window).alias("band_after"),
    )

    def make_transition(week: Column, from_band: Column, to_band: Column) -> Column:
        return F.struct(
            week.alias("week"), from_band.alias("from_band"), to_band.alias("to_band")
        )

    from_previous = make_transition(
        F.col("week"), F.coalesce("band_before", F.lit(ABSENT_BAND)), F.col("band")
    )
    to_absent = make_transition(
        F.date_add("week", 7), F.col("band"), F.lit(ABSENT_BAND)
    )
    transitions = F.when(
        F.isnull("band_after"), F.array(from_previous, to_absent)
    ).otherwise(F.array(from_previous))
    counts = (
        banded.select(F.inline(transitions))
        .groupBy("week", "from_band", "to_band")
        .agg(F.count("*").alias("points"))
    )
    has_rows = F.max("to_band").over(Window.partitionBy("week")) != ABSENT_BAND
    return counts.withColumn("has_rows", has_rows).filter("has_rows").drop("has_rows")


def aggregate_grid_cells(
    regional: DataFrame, cell_degrees: Sequence[float] = CELL_DEGREES
) -> DataFrame:
    """Compute weekly totals and distinct region counts per grid cell at each zoom level.

    Points are aggregated once at the finest resolution and rolled up into coarser cells, so every
    cell size must be an integer multiple of the smallest.
    """
    min_cell_size = min(cell_degrees)
    base_cells = sum_measures(
        regional.filter(is_mappable()),
        week_start(DAY).alias("week"),
        "region",
        F.floor(F.col("latitude") / min_cell_size).alias("y"),
        F.floor(F.col("longitude") / min_cell_size).alias("x"),
    )
    scale_factors = F.lit([size / min_cell_size for size in cell_degrees])
    cell_cols = {
        f"cell_{axis}": F.floor(F.col(axis) / F.col("width")).cast("int")
        for axis in "yx"
    }
    return (
        base_cells.select("*", F.posexplode(scale_factors).alias("zoom", "width"))
        .withColumns(cell_cols)
        .groupBy("week", "zoom", *cell_cols)
        .agg(
            F.count_distinct("region").alias("regions"),
            *(F.sum(m).alias(m) for m in MEASURES),
        )
    )
