"""Position history per place, and imputation of missing or invalid coordinates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseatlas.functions.positions import has_valid_position
from caseatlas.operators.filters import filter_not_null
from caseatlas.operators.joins import GROUP_SALT_BUCKETS, null_safe_join
from caseatlas.operators.series import day_window, run_number, cumulative_window
from caseatlas.schema import DAY, PLACE, POSITION


def build_position_history(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 place dimension with one row per period at the same position.

    Each day's position comes from the report with the highest id among those with valid
    coordinates. ``valid_to`` is the first day of the next period, or null for the current one.
    """
    valid_reports = filter_not_null(reports, DAY, "country_region").filter(
        has_valid_position()
    )
    daily = valid_reports.groupBy(*PLACE, DAY).agg(
        *(F.max_by(name, "id").alias(name) for name in POSITION)
    )
    same_lat, same_lon = (
        F.lag(name).over(day_window()) == F.col(name) for name in POSITION
    )
    periods = (
        daily.withColumn("stay", run_number(same_lat & same_lon, day_window()))
        .groupBy(*PLACE, "stay", *POSITION)
        .agg(F.min(DAY).alias("valid_from"), F.count("*").alias("days_seen"))
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy(*PLACE).orderBy("stay"))
    return periods.select(
        *PLACE, "valid_from", valid_to.alias("valid_to"), *POSITION, "days_seen"
    )


def _fallback_lookup_keys() -> Column:
    """Return a row's position lookup keys in priority order: place, division, country."""
    country, admin1, admin2 = map(F.col, PLACE)
    null_string = F.lit(None).cast("string")

    def build_key(origin: str, *parts: Column) -> Column:
        fields = (value.alias(name) for name, value in zip(PLACE, parts, strict=True))
        return F.struct(F.lit(origin).alias("origin"), *fields)

    has_parent_division = admin1.isNotNull() & admin2.isNotNull()
    return F.array(
        build_key("place", country, admin1, admin2),
        F.when(
            has_parent_division, build_key("division", country, admin1, null_string)
        ),
        build_key("country", country, null_string, null_string),
    )


def _join_positions_as_of(known_positions: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the latest known position on or before each requested day, per place.

    This as-of join unions both sides, aggregates to one row per place and day, and forward-fills
    the position. All lookups for the same country and day therefore collapse to a single row. The
    result is replicated per requested salt bucket (``slice``) to spread the join back across tasks.
    """
    lookup_keys = lookups.select(*PLACE, DAY, "slice")
    position_aggs = (F.max_by(name, "id").alias(name) for name in POSITION)
    fill_window = cumulative_window(day_window())
    return (
        known_positions.select(*PLACE, DAY, "id", *POSITION)
        .unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy(*PLACE, DAY)
        .agg(F.collect_set("slice").alias("slice"), *position_aggs)
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(fill_window)
                for name in POSITION
            }
        )
        .withColumn("slice", F.explode("slice"))
    )


def impute_positions(reports: DataFrame) -> DataFrame:
    """Impute missing or invalid positions from the last known position of the place or a parent.

    ``origin`` records the level used: ``place``, ``division``, ``country`` or ``none``.
    """
    dated_reports = filter_not_null(reports, DAY, "country_region")
    lookups = (
        dated_reports.filter(~has_valid_position())
        .select("id", DAY, *PLACE)
        .distinct()
        .select(
            "id",
            DAY,
            F.posexplode(_fallback_lookup_keys()).alias("preference", "lookup"),
        )
        .filter(F.isnotnull("lookup"))
        .select("id", DAY, "preference", "lookup.*")
        .withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(GROUP_SALT_BUCKETS)))
    )
    as_of_positions = _join_positions_as_of(
        dated_reports.filter(has_valid_position()), lookups
    )
    candidate = F.when(
        F.isnotnull("latitude"), F.struct("preference", "origin", *POSITION)
    )
    return (
        null_safe_join(lookups, as_of_positions, [*PLACE, DAY, "slice"])
        .groupBy("id")
        .agg(F.min(candidate).alias("best"))
        .withColumn("origin", F.coalesce("best.origin", F.lit("none")))
        .select("id", "origin", "best.latitude", "best.longitude")
    )
