"""Deterministic previews of the rows a load would write."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseatlas.days import DayRange
from caseatlas.operators.cleaning import clean
from caseatlas.operators.filters import on_date
from caseatlas.operators.ranking import PREVIEW_ROWS, preview
from caseatlas.operators.summaries import label_places, sum_by_place_day
from caseatlas.schema import DAY, PLACE, POSITION


def preview_daily_rows(
    reports: DataFrame, day: date | None = None, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` cleaned reports by id, for ``day`` or all dates including nulls."""
    return preview(clean(reports, DayRange.single(day)), ["id"], n)


def preview_regional_rows(
    reports: DataFrame, day: date | None = None, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` regional summary rows, ordered by day, place and position.

    Rows are not rounded or validated. They all fall within the first ``n`` (day, country) pairs,
    so later days are filtered out before aggregation.
    """
    daily = clean(on_date(reports, day))
    prefix_keys = [DAY, "country_region"]
    last_day = (
        preview(daily.select(*prefix_keys).distinct(), prefix_keys, n)
        .select(F.max(DAY))
        .scalar()
    )
    totals = sum_by_place_day(daily.filter(F.col(DAY) <= last_day))
    return label_places(preview(totals, [DAY, *PLACE, *POSITION], n))
