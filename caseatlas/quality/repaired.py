"""Country totals with all data quality repairs applied."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseatlas.functions.places import place_level
from caseatlas.operators.filters import drop_totals, filter_not_null
from caseatlas.operators.records import latest_reports
from caseatlas.operators.series import day_window, cumulative_window
from caseatlas.operators.summaries import daily_cases
from caseatlas.quality.names import map_canonical_spellings
from caseatlas.quality.timelines import with_adjusted_cases
from caseatlas.schema import DAY, PLACE
from caseatlas.session import materialize


def repair_country_cases(reports: DataFrame) -> DataFrame:
    """Compute new cases per day and canonical country name, counting each case once.

    Country names are canonicalized, which also exposes misspelt global totals. Reports are
    deduplicated to the latest record per place and day, and corrections are deducted from earlier
    days. A place's missing days are filled from its divisions; ``level`` is the coarsest available.
    Up to its last national report, a country's daily cases sum to its national net total.
    """
    spellings = materialize(
        map_canonical_spellings(reports).select("country_region", "usual")
    )
    canonicalized = (
        filter_not_null(reports, DAY)
        .join(spellings, "country_region")
        .withColumn("country_region", F.col("usual"))
    )
    daily = daily_cases(drop_totals(latest_reports(canonicalized, "confirmed_change")))
    daily = materialize(
        filter_not_null(daily, "confirmed").withColumn("level", place_level())
    )
    by_level = [daily.filter(F.col("level") == level) for level in range(3)]
    admin2 = with_adjusted_cases(by_level[2].withColumnRenamed("confirmed", "reported"))
    admin1 = _fill_from_divisions(
        by_level[1], filter_not_null(admin2, "admin_region_1"), "admin_region_2"
    )
    divisions = admin1.unionByName(admin2.filter(F.isnull("admin_region_1")))
    countries = _fill_from_divisions(
        by_level[0], divisions, "admin_region_1", "admin_region_2"
    )
    renames = {"country_region": "country", "adjusted": "confirmed"}
    return countries.withColumnsRenamed(renames).select(
        DAY, "country", "level", "confirmed"
    )


def _fill_from_divisions(
    parents: DataFrame, divisions: DataFrame, *division_cols: str
) -> DataFrame:
    """Fill the missing days in each parent's series with the sum of its divisions.

    A report includes all cases since the previous one, so filled cases are deducted from the
    parent's next report.
    """
    child_cases = divisions.drop("reported", *division_cols).withColumnRenamed(
        "adjusted", "below"
    )
    daily = (
        parents.unionByName(child_cases, allowMissingColumns=True)
        .groupBy(*PLACE, DAY)
        .agg(
            F.min("level").alias("level"),
            *(F.sum(n).alias(n) for n in ("confirmed", "below"))
        )
    )
    is_gap = F.isnull("confirmed")
    window = day_window()
    filled_total = F.sum(F.when(is_gap, F.col("below")).otherwise(0)).over(
        cumulative_window(window)
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    deducted = F.last(F.when(~is_gap, F.col("filled")), ignorenulls=True).over(
        preceding_window
    )
    net_cases = F.col("confirmed") - (F.col("filled") - F.coalesce(deducted, F.lit(0)))
    series = daily.withColumn("filled", filled_total).withColumn(
        "reported", F.coalesce(net_cases, "below")
    )
    return with_adjusted_cases(series.select(*PLACE, DAY, "reported", "level"))
