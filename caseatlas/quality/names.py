"""Detect label collisions, spelling variants and aliases in place names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseatlas.functions.places import normalize_place_name, place_label
from caseatlas.functions.positions import has_known_position
from caseatlas.operators.components import find_components
from caseatlas.operators.filters import filter_not_null
from caseatlas.operators.joins import with_group_totals
from caseatlas.schema import PLACE, POINT, POSITION
from caseatlas.session import materialize


def _count_rows(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def _frequency_sort_key(column_name: str) -> Column:
    """Build a sort key whose minimum is the most frequent name, breaking ties by lowest name."""
    return F.struct(
        (-F.col("row_count")).alias("minus_rows"), F.col(column_name).alias("name")
    )


def find_label_collisions(reports: DataFrame) -> DataFrame:
    """Find distinct places that share a label and would be merged on the dashboard."""
    places = _count_rows(filter_not_null(reports, "country_region"), *PLACE)
    # Window partitions stay small: at most one place per way of splitting the label on commas.
    place_count = F.count("*").over(Window.partitionBy("region"))
    labelled = places.withColumn("region", place_label()).withColumn(
        "places", place_count
    )
    return labelled.filter(F.col("places") > 1).select(
        "region", *PLACE, "places", "row_count"
    )


def map_canonical_spellings(reports: DataFrame) -> DataFrame:
    """Map each country spelling to its most common variant, ignoring case, accents and padding."""
    spellings = _count_rows(
        filter_not_null(reports, "country_region"), "country_region"
    )
    country_window = Window.partitionBy("folded")
    return spellings.withColumn(
        "folded", normalize_place_name("country_region")
    ).select(
        "country_region",
        F.min(_frequency_sort_key("country_region"))
        .over(country_window)["name"]
        .alias("usual"),
        "row_count",
        F.count("*").over(country_window).alias("spellings"),
    )


def find_alias_groups(regional: DataFrame) -> DataFrame:
    """Group labels transitively connected by shared positions under their most frequent label.

    Each label is linked to the lowest label at its position rather than to all the others, which
    produces the same connected components with only one edge per point.
    """
    points = materialize(_count_rows(regional, *POINT))
    known_points = points.filter(has_known_position() & (F.col("region") != "")).select(
        *POINT
    )
    edges = with_group_totals(
        known_points, POSITION, "region", anchor=(F.min, "region")
    )
    regions = points.groupBy("region").agg(F.sum("row_count").alias("row_count"))
    grouped = with_group_totals(
        find_components(edges.select("region", "anchor")).label(regions, "region"),
        ["component"],
        "region",
        main=(F.min, _frequency_sort_key("region")),
        group_size=(F.sum, F.lit(1)),
    )
    return grouped.select(
        "region", F.col("main.name").alias("main_region"), "group_size"
    )
