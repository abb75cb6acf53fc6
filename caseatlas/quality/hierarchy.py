"""Reconcile the source's overlapping hierarchy levels: world, country and two division levels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseatlas.functions.places import place_level
from caseatlas.operators.cleaning import filter_valid_reports
from caseatlas.operators.filters import filter_not_null
from caseatlas.operators.summaries import country_summary
from caseatlas.schema import DAY, MEASURES, PLACE, WORLD

_LEVELS = ("world", "country", "division")


def _hierarchy_node(level: str) -> Column:
    """Build a row's hierarchy key at ``level``: world, country or first-level division."""
    depth = _LEVELS.index(level)
    fields = (
        (F.col(name) if index < depth else F.lit(None).cast("string")).alias(name)
        for index, name in enumerate(PLACE[:2])
    )
    return F.struct(F.lit(level).alias("level"), *fields)


def reconcile_levels(reports: DataFrame) -> DataFrame:
    """Compare each parent's reported cases with the sum of its children's, on days that have both.

    Each report is exploded to its own node and its parent node, so only one aggregation is needed.
    """
    is_world = F.col("country_region") == WORLD
    has_admin1, has_admin2 = (F.isnotnull(name) for name in PLACE[1:])
    own_node = (
        F.when(is_world, _hierarchy_node("world"))
        .when(~has_admin1 & ~has_admin2, _hierarchy_node("country"))
        .when(~has_admin2, _hierarchy_node("division"))
    )
    parent_node = (
        F.when(is_world, None)
        .when(has_admin1 & has_admin2, _hierarchy_node("division"))
        .when(has_admin1 | has_admin2, _hierarchy_node("country"))
        .otherwise(_hierarchy_node("world"))
    )
    exploded = filter_not_null(
        reports, DAY, "country_region", "confirmed_change"
    ).select(
        DAY,
        "confirmed_change",
        F.posexplode(F.array(own_node, parent_node)).alias("up", "node"),
    )
    is_child = F.col("up") == 1
    cases = F.col("confirmed_change")
    totals = (
        filter_not_null(exploded, "node")
        .groupBy(DAY, "node.level", "node.country_region", "node.admin_region_1")
        .agg(
            F.sum(F.when(~is_child, cases)).alias("own"),
            F.sum(F.when(is_child, cases)).alias("children"),
            F.count_if(is_child).alias("child_rows"),
        )
    )
    return filter_not_null(totals, "own", "children").withColumn(
        "gap", F.col("own") - F.col("children")
    )


def single_level_totals(reports: DataFrame) -> DataFrame:
    """Compute daily country totals from the coarsest available level to avoid double counting.

    ``confirmed_all_levels`` is the sum over all levels, as loaded into the country serving table.
    """
    level_totals = country_summary(
        filter_valid_reports(reports).withColumn("level", place_level()), "level"
    )
    return level_totals.groupBy(DAY, "country").agg(
        F.min("level").alias("level"),
        *(F.min_by(name, "level").alias(name) for name in MEASURES),
        F.sum("confirmed").alias("confirmed_all_levels"),
    )
