"""Case rankings from raw reports, over time, and by administrative division."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseatlas.days import DASHBOARD_DAYS, DayRange
from caseatlas.functions.dates import week_start
from caseatlas.functions.places import place_label
from caseatlas.operators.cleaning import filter_valid_reports
from caseatlas.operators.filters import drop_zero_totals, filter_not_null
from caseatlas.operators.ranking import (
    TABLE_ROWS,
    descending_order,
    top_k,
    top_k_per_group,
)
from caseatlas.operators.series import (
    value_at_day_offset,
    fill_missing_days,
    day_window,
)
from caseatlas.operators.summaries import sum_changes, sum_measures
from caseatlas.schema import DAY, PLACE


def top_reported_regions(
    reports: DataFrame, days: DayRange, k: int = TABLE_ROWS
) -> DataFrame:
    """Return the top ``k`` regions by new cases in ``days``, grouping raw reports by label."""
    totals = sum_changes(
        filter_valid_reports(reports, days), place_label().alias("region")
    )
    top_regions = top_k(totals, descending_order("confirmed"), k)
    # At most k rows remain, so it is safe to collect them into one array to assign ranks.
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(-F.col("confirmed"), "region", "confirmed"))
    )
    return top_regions.select(F.posexplode(sorted_rows).alias("ahead", "row")).select(
        (F.col("ahead") + 1).alias("rank"),
        "row.region",
        F.col("row.confirmed").alias("metric"),
    )


def ranking_history(
    regional: DataFrame, window_days: int = DASHBOARD_DAYS, k: int = TABLE_ROWS
) -> DataFrame:
    """Return the top ``k`` regions by rolling cases per stored day, with the prior day's rank."""
    lookback = window_days - 1
    series = fill_missing_days(
        sum_measures(regional, "region", DAY), ["region"], "confirmed", lookback
    )
    rolling_sum = F.sum("confirmed").over(
        day_window(["region"]).rangeBetween(-lookback, 0)
    )
    ranked = top_k_per_group(
        series.withColumn("metric", rolling_sum), [DAY], descending_order(), k
    )
    return ranked.join(regional.select(DAY).distinct(), DAY).select(
        F.col(DAY).alias("as_of"),
        "rank",
        "region",
        "metric",
        value_at_day_offset("rank", -1, day_window(["region"])).alias("previous_rank"),
    )


def top_divisions(reports: DataFrame, k: int = TABLE_ROWS) -> DataFrame:
    """Return the top ``k`` second-level divisions by cases per country and week.

    ``share`` is relative to all the country's second-level cases that week, not just the top ``k``.
    """
    group_keys = ["week", "country_region"]
    division_cols = PLACE[1:]
    second_level = filter_not_null(filter_valid_reports(reports), "admin_region_2")
    place_totals = sum_changes(second_level, week_start(DAY).alias("week"), *PLACE)
    nonzero_totals = drop_zero_totals(place_totals, "confirmed")
    country_totals = nonzero_totals.groupBy(*group_keys).agg(
        F.sum("confirmed").alias("total")
    )
    ranked = top_k_per_group(
        nonzero_totals, group_keys, descending_order("confirmed", division_cols), k
    )
    share = (F.col("confirmed") / F.col("total")).alias("share")
    return ranked.join(country_totals, group_keys).select(
        *group_keys, "rank", *division_cols, "confirmed", share
    )
