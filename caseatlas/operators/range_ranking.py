"""Exact top-k over many date ranges, without summing every key for every range.

Uses the uniform threshold algorithm of Cao and Wang, "Efficient Top-K Query Calculation in
Distributed Networks" (2004), treating each day as a node:

1. Sum each day's top k keys over the ranges containing that day. The k-th largest total is a lower
   bound for every key in the range's true top k.
2. A key that reaches the bound over n days must reach 1/n of it on at least one day. Sum and rank
   only the keys that meet this daily threshold.

Case counts have a long tail, so the second step prunes most keys, and the cost is a few scans
regardless of the number of ranges. The bound includes the key that set it, so keys that would lose
the tie-break are pruned too. A key matches each range at most once: on its peak day in that range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseatlas.operators.ranking import TABLE_ROWS, descending_order, top_k_per_group
from caseatlas.operators.series import with_dates
from caseatlas.schema import DAY
from caseatlas.session import ScratchSpace, materialize

RANGE_COLUMNS = ("first_day", "last_day")


def top_k_per_range(
    df: DataFrame, ranges: DataFrame, key: str, measure: str, k: int = TABLE_ROWS
) -> DataFrame:
    """Find the ``k`` keys with the largest sum of ``measure`` for each distinct row of ``ranges``.

    Returns the columns of ``ranges`` plus ``key``, ``metric`` and ``rank``. Ties are broken by
    ascending key, and only keys with rows in the range are ranked.
    """
    start, end = map(F.col, RANGE_COLUMNS)
    with ScratchSpace(df.sparkSession) as scratch:
        daily = scratch.materialize(
            df.groupBy(key, DAY).agg(F.sum(measure).alias("metric"))
        )
        range_days = with_dates(ranges, start, end, daily.select(DAY)).select(
            *ranges.columns,
            F.size("dates").alias("days"),
            F.explode("dates").alias(DAY)
        )
        range_days = scratch.materialize(range_days)

        def rank_candidates(candidates: DataFrame) -> DataFrame:
            in_range = F.filter("series", lambda entry: entry[DAY].between(start, end))
            total = F.aggregate(
                in_range["metric"], F.lit(0).cast("long"), lambda acc, x: acc + x
            )
            totals = candidates.select(*ranges.columns, key).join(
                _collect_series(daily, key), key
            )
            totals = totals.select(*ranges.columns, key, total.alias("metric"))
            return top_k_per_group(
                totals, ranges.columns, descending_order(ties=[key]), k
            )

        daily_top_k = top_k_per_group(
            daily, [DAY], descending_order(ties=[key]), k
        ).join(range_days, DAY)
        # Fewer than k candidates means the range has no other keys, so the last one sets the bound.
        bound_aggs = F.min("metric").alias("bar"), F.max_by(key, "rank").alias(
            "bar_key"
        )
        bounds = (
            rank_candidates(daily_top_k.select(*ranges.columns, key).distinct())
            .groupBy(*RANGE_COLUMNS)
            .agg(*bound_aggs)
        )
        # A negative bound cannot be divided across days, since a key may have rows on only one day.
        threshold = _rank_sort_key(F.least("bar", F.expr("bar div days")), "bar_key")
        days_with_bounds = range_days.join(bounds, list(RANGE_COLUMNS))
        thresholds = scratch.materialize(
            days_with_bounds.withColumn("hurdle", threshold)
        )
        return materialize(rank_candidates(_contenders(daily, thresholds, key)))


def _rank_sort_key(metric: Column, key: str) -> Column:
    """Build a sort key that orders by descending metric, then ascending key."""
    return F.struct((-metric).alias("metric"), F.col(key).alias("key"))


def _collect_series(daily: DataFrame, key: str) -> DataFrame:
    return daily.groupBy(key).agg(
        F.collect_list(F.struct(DAY, "metric")).alias("series")
    )


def _contenders(daily: DataFrame, hurdles: DataFrame, key: str) -> DataFrame:
    """Return key-range pairs where the key meets the threshold on its first peak day in range."""
    day, metric = F.col(DAY), F.col("metric")
    sort_key = _rank_sort_key(metric, key)
    loosest_thresholds = hurdles.groupBy(DAY).agg(F.max("hurdle").alias("easiest"))
    candidates = daily.join(loosest_thresholds, DAY).filter(
        sort_key <= F.col("easiest")
    )
    before = F.filter(
        "series", lambda entry: (entry[DAY] < day) & (entry.metric >= metric)
    )
    after = F.filter(
        "series", lambda entry: (entry[DAY] > day) & (entry.metric > metric)
    )
    dominating_days = {
        "before": F.array_max(before[DAY]),
        "after": F.array_min(after[DAY]),
    }
    peaks = (
        candidates.join(_collect_series(daily, key), key)
        .withColumns(dominating_days)
        .drop("series")
    )
    start, end = map(F.col, RANGE_COLUMNS)
    is_dominated = (F.col("before") >= start) | (F.col("after") <= end)
    return peaks.join(hurdles, DAY).filter(
        (sort_key <= F.col("hurdle")) & ~is_dominated.eqNullSafe(True)
    )
