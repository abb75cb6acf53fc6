"""Estimates from bounded-size sketches, which avoid collecting a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseatlas.functions.bands import PERCENT_STEPS
from caseatlas.functions.dates import minutes_since_midnight, week_start
from caseatlas.functions.hashing import row_hash
from caseatlas.operators.filters import filter_not_null
from caseatlas.operators.summaries import unpivot_measures, sum_measures
from caseatlas.schema import DAY, PLACE, POINT
from caseatlas.session import materialize

# 2**14 HyperLogLog buckets take 8 kB and have a standard error of 0.8%.
_LOG2_BUCKETS = 14
# Limits the relative rank error of a percentile to 1/10,000.
_RANK_ACCURACY = 10_000
# At most one in this many counters can reach the threshold, which bounds the false positive rate.
_COUNTERS_PER_HEAVY_HITTER = 8

DELAY_PERCENTILES = (50, 90, 99)


def place_sketches(reports: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of reporting places per country and week."""
    return (
        filter_not_null(reports, DAY, "country_region")
        .groupBy("country_region", week_start(DAY).alias("week"))
        .agg(F.hll_sketch_agg(row_hash(PLACE), _LOG2_BUCKETS).alias("sketch"))
    )


def count_places(sketches: DataFrame) -> DataFrame:
    """Estimate distinct places per country and week. Null keys mark subtotal and total rows."""
    keys = ["country_region", "week"]
    place_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("places")
    grouped_counts = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        place_count
    )
    # Compute the grand total separately, because a cube omits it on empty input.
    return grouped_counts.unionByName(
        sketches.agg(place_count), allowMissingColumns=True
    )


def approx_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate percentile and exact ``row_count`` per group and ``percent``."""
    quantiles = [percent / 100 for percent in percentiles]
    group_stats = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(value_col, quantiles, _RANK_ACCURACY).alias("values"),
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "values")
    exploded = group_stats.select(
        *keys, "row_count", F.explode(percentile_map).alias("percent", value_col)
    )
    return exploded.select(*keys, "percent", "row_count", value_col)


def suggest_thresholds(
    regional: DataFrame, percentiles: Sequence[int] = PERCENT_STEPS
) -> DataFrame:
    """Suggest band thresholds per week and measure from percentiles of positive point totals."""
    totals = unpivot_measures(
        sum_measures(regional, week_start(DAY).alias("week"), *POINT)
    )
    positive_totals = totals.filter(F.col("metric") > 0)
    return approx_percentiles(
        positive_totals, ["week", "measure"], "metric", percentiles
    ).withColumnsRenamed({"row_count": "points", "metric": "threshold"})


def report_delay_percentiles(
    reports: DataFrame, percentiles: Sequence[int] = DELAY_PERCENTILES
) -> DataFrame:
    """Estimate per-country percentiles of minutes from the report date's start to ``load_time``."""
    delays = filter_not_null(reports, DAY, "load_time", "country_region").withColumn(
        "delay_minutes", minutes_since_midnight(DAY, "load_time")
    )
    return approx_percentiles(delays, ["country_region"], "delay_minutes", percentiles)


def find_heavy_hitter_regions(
    regional: DataFrame, share_denominator: int = 10_000
) -> DataFrame:
    """Return regions with at least ``1 / share_denominator`` of all cases, and the grand ``total``.

    The first pass sums cases into a fixed number of counters by region hash. A region can be a
    heavy hitter only if its counter reaches the threshold, so the second pass shuffles little of
    the long tail, and the resulting ``estimate`` is exact.
    """
    counter_id = F.pmod(
        F.xxhash64("region"), F.lit(_COUNTERS_PER_HEAVY_HITTER * share_denominator)
    )
    cases = regional.filter(F.col("confirmed") > 0).withColumn("counter", counter_id)
    estimate = F.sum("confirmed").alias("estimate")
    counters = materialize(cases.groupBy("counter").agg(estimate))

    def filter_heavy_hitters(df: DataFrame) -> DataFrame:
        with_total = df.withColumn("total", counters.select(F.sum("estimate")).scalar())
        return with_total.filter(
            F.col("estimate").cast("decimal(20, 0)") * share_denominator
            >= F.col("total")
        )

    candidates = cases.join(filter_heavy_hitters(counters), "counter", "left_semi")
    return filter_heavy_hitters(candidates.groupBy("region").agg(estimate))
