"""Cluster map points by proximity and regions by the shape of their case curves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseatlas.days import DayRange
from caseatlas.functions.dates import day_literal
from caseatlas.functions.positions import is_mappable
from caseatlas.operators.filters import filter_date_range
from caseatlas.operators.kmeans import fit_kmeans
from caseatlas.operators.proximity import find_cube_components, with_cubes
from caseatlas.schema import DAY, POINT, POSITION
from caseatlas.session import materialize


def cluster_outbreak_areas(
    regional: DataFrame, days: DayRange, min_cases: int = 100, distance_km: float = 50.0
) -> DataFrame:
    """Cluster points with at least ``min_cases`` by single linkage within ``distance_km``.

    ``cluster_id`` is the minimum id among the cluster's source rows.
    """
    points = (
        filter_date_range(regional, days)
        .filter(is_mappable())
        .groupBy(*POINT)
        .agg(F.sum("confirmed").alias("confirmed"), F.min("id").alias("id"))
    )
    hotspots = materialize(
        with_cubes(points.filter(F.col("confirmed") >= min_cases), distance_km)
    )
    cube_totals = hotspots.groupBy("cube").agg(
        F.min("id").alias("id"),
        F.count("*").alias("points"),
        F.sum("confirmed").alias("confirmed"),
    )
    # Aggregate over grid cubes rather than points: their fixed number bounds the window size.
    component_window = Window.partitionBy("component")
    labelled_cubes = find_cube_components(hotspots).label(cube_totals, "cube")
    cluster_totals = labelled_cubes.select(
        "cube",
        F.min("id").over(component_window).alias("cluster_id"),
        F.sum("points").over(component_window).alias("cluster_points"),
        F.sum("confirmed").over(component_window).alias("cluster_confirmed"),
    )
    return (
        hotspots.select(*POINT, "confirmed", "cube")
        .join(cluster_totals, "cube")
        .drop("cube")
    )


def cluster_map_markers(
    regional: DataFrame, days: DayRange, num_markers: int = 50
) -> DataFrame:
    """Assign each position with cases to a marker placed at a case-weighted k-means centroid."""
    mappable = filter_date_range(regional, days).filter(is_mappable())
    totals = mappable.groupBy(*POSITION).agg(F.sum("confirmed").alias("confirmed"))
    positions = materialize(totals.filter(F.col("confirmed") > 0))
    features = F.array(*POSITION)
    model = fit_kmeans(positions, features, F.col("confirmed"), num_markers)
    return positions.withColumn("marker", model.cluster(features)).withColumns(
        {
            f"marker_{name}": model.mean("marker", axis)
            for axis, name in enumerate(POSITION)
        }
    )


def cluster_curve_shapes(
    regional: DataFrame, days: DayRange, num_clusters: int = 8, min_cases: int = 1000
) -> DataFrame:
    """Cluster regions by the share of their cases in each week of ``days``."""
    week = F.floor(F.datediff(DAY, day_literal(days.first)) / 7)
    week_indices = range((days.last - days.first).days // 7 + 1)
    weekly_totals = (
        F.sum(F.when(week == i, F.col("confirmed")).otherwise(0)) for i in week_indices
    )
    curves = (
        filter_date_range(regional, days)
        .groupBy("region")
        .agg(
            F.sum("confirmed").alias("confirmed"),
            F.array(*weekly_totals).alias("weekly"),
        )
    )
    eligible_curves = materialize(curves.filter(F.col("confirmed") >= min_cases))
    weekly_shares = F.array(
        *(F.col("weekly")[i] / F.col("confirmed") for i in week_indices)
    )
    model = fit_kmeans(eligible_curves, weekly_shares, F.lit(1), num_clusters)
    return eligible_curves.select(
        "region", "confirmed", model.cluster(weekly_shares).alias("cluster")
    )
