"""Differences between two snapshots, or between the source and a stored table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseatlas.days import DayRange
from caseatlas.functions.dates import format_day
from caseatlas.functions.places import place_label
from caseatlas.operators.cleaning import filter_valid_reports
from caseatlas.schema import DAY, MEASURE_OF_CHANGE, MEASURES, PLACE


def compare_sums(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare the old and new sums of each measure per key, with null where a side lacks the key.

    ``change`` is ``added``, ``removed``, ``revised`` or ``same``. The inputs are unioned and summed
    in one aggregation, which avoids a join and lets null keys match.
    """
    sides = {"old": old, "new": new}
    prefixed = (
        df.select(*keys, *(F.col(name).alias(f"{side}_{name}") for name in MEASURES))
        for side, df in sides.items()
    )
    unioned = DataFrame.unionByName(*prefixed, allowMissingColumns=True)
    sums = (F.sum(name).alias(name) for name in unioned.columns if name not in keys)
    is_unchanged = (F.col("old_confirmed") == F.col("new_confirmed")) & (
        F.col("old_death") == F.col("new_death")
    )
    change_type = (
        F.when(F.isnull("old_confirmed"), "added")
        .when(F.isnull("new_confirmed"), "removed")
        .when(is_unchanged, "same")
        .otherwise("revised")
    )
    totals = unioned.groupBy(*keys).agg(*sums)
    return totals.select(
        *keys, change_type.alias("change"), *totals.columns[len(keys) :]
    )


def find_changed_measures(
    old: DataFrame, new: DataFrame, refresh_range: DayRange
) -> DataFrame:
    """Find changed measures by day and place; ``missed`` flags those outside ``refresh_range``."""
    snapshots = (
        filter_valid_reports(reports).withColumnsRenamed(MEASURE_OF_CHANGE)
        for reports in (old, new)
    )
    compared = compare_sums(*snapshots, [DAY, *PLACE])
    return compared.filter(F.col("change") != "same").withColumn(
        "missed", ~refresh_range.covers()
    )


def compute_drift(regional: DataFrame, reports: DataFrame) -> DataFrame:
    """Return daily region match counts and measure deltas between the source and stored table."""
    source = filter_valid_reports(reports).withColumnsRenamed(MEASURE_OF_CHANGE)
    compared = compare_sums(
        regional, source.withColumn("region", place_label()), [DAY, "region"]
    )
    change_types = {
        "matching": "same",
        "differing": "revised",
        "source_only": "added",
        "stored_only": "removed",
    }
    return compared.groupBy(DAY).agg(
        *(
            F.count_if(F.col("change") == change).alias(name)
            for name, change in change_types.items()
        ),
        *(
            F.sum(F.zeroifnull(f"new_{name}") - F.zeroifnull(f"old_{name}")).alias(
                f"{name}_gap"
            )
            for name in MEASURES
        ),
    )


def _daily_losses(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return both snapshots' row and case counts per country and day, and any decrease in each."""

    def aggregate_daily(reports: DataFrame, side: str) -> DataFrame:
        row_count = F.count("*")
        case_count = F.sum("confirmed_change")
        grouped = filter_valid_reports(reports).groupBy("country_region", DAY)
        return grouped.agg(
            row_count.alias(f"{side}_rows"), case_count.alias(f"{side}_cases")
        )

    def compute_loss(metric: str) -> Column:
        return F.greatest(F.col(f"old_{metric}") - F.col(f"new_{metric}"), F.lit(0))

    joined = (
        aggregate_daily(old, "old")
        .join(aggregate_daily(new, "new"), ["country_region", DAY], "full")
        .na.fill(0)
    )
    return joined.withColumns(
        {f"lost_{metric}": compute_loss(metric) for metric in ("rows", "cases")}
    )


def compute_country_losses(
    old: DataFrame, new: DataFrame, tolerance_percent: int = 2
) -> DataFrame:
    """Check each country for data loss between the old and new snapshots.

    Days are compared individually and only decreases are summed, so an added day cannot offset a
    lost one. ``lost_days`` lists the dates with no remaining rows. ``verdict`` is ``missing``,
    ``new``, ``lost_days``, ``lost_rows``, ``lost_cases`` or ``ok``.
    """

    def exceeds_tolerance(metric: str) -> Column:
        return (
            F.col(f"lost_{metric}") * 100 > F.col(f"old_{metric}") * tolerance_percent
        )

    losses = _daily_losses(old, new)
    lost_dates = F.collect_list(F.when(F.col("new_rows") == 0, format_day(F.col(DAY))))
    country_losses = losses.groupBy("country_region").agg(
        *(
            F.sum(name).alias(name)
            for name in losses.drop("country_region", DAY).columns
        ),
        F.array_join(F.sort_array(lost_dates), " ").alias("lost_days"),
    )
    verdict = (
        F.when(F.col("new_rows") == 0, "missing")
        .when(F.col("old_rows") == 0, "new")
        .when(F.col("lost_days") != "", "lost_days")
        .when(exceeds_tolerance("rows"), "lost_rows")
        .when(exceeds_tolerance("cases"), "lost_cases")
        .otherwise("ok")
    )
    return country_losses.withColumn("verdict", verdict)


def find_days_with_row_loss(
    old: DataFrame, new: DataFrame, tolerance_percent: float
) -> DataFrame:
    """Find days on which the row loss across all countries exceeds ``tolerance_percent``."""
    sums = (F.sum(name).alias(name) for name in ("old_rows", "lost_rows"))
    daily_totals = _daily_losses(old, new).groupBy(DAY).agg(*sums)
    return daily_totals.filter(
        F.col("lost_rows") * 100 > F.col("old_rows") * tolerance_percent
    )
