"""Batch-compute panels for all logged dashboard views, each with its own country and time range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseatlas.functions.dates import format_day, parse_day, week_start
from caseatlas.operators.range_ranking import RANGE_COLUMNS, top_k_per_range
from caseatlas.operators.ranking import TABLE_ROWS
from caseatlas.operators.series import with_dates
from caseatlas.schema import DAY, MEASURES

DEFAULT_FROM, DEFAULT_TO = "now-7d", "now"

_DAYS_AGO_PATTERN = r"^now-([0-9]{1,4})d\z"


def _parse_range_bound(text: Column, now: Column) -> Column:
    """Parse ``now``, ``now-Nd`` or ``YYYY-MM-DD`` to a date; return null for any other input."""
    days_ago = F.regexp_extract(text, _DAYS_AGO_PATTERN, 1).cast("int")
    return (
        F.when(text == "now", now)
        .when(text.rlike(_DAYS_AGO_PATTERN), F.date_sub(now, days_ago))
        .otherwise(parse_day(text))
    )


def resolve_ranges(views: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per view, with the first and last date whose midnight is in its time range.

    ``status`` is ``malformed``, ``empty`` or ``ok``. The dates and ``label`` are null unless it
    is ``ok``.
    """
    view_date = F.to_date("viewed_at")
    # Round relative lower bounds up: one that falls partway through a day excludes its midnight.
    is_after_midnight = F.col("viewed_at") > view_date.cast("timestamp_ntz")
    view_date_ceil = F.date_add(view_date, is_after_midnight.cast("int"))
    lower = _parse_range_bound(
        F.coalesce("range_from", F.lit(DEFAULT_FROM)), view_date_ceil
    )
    upper = _parse_range_bound(F.coalesce("range_to", F.lit(DEFAULT_TO)), view_date)
    # Deduplicate views with an aggregation. With ``distinct``, downstream filters would be
    # pushed down, and each would re-parse the range strings.
    bounds = views.groupBy("view_id", *passthrough_cols).agg(
        F.min(lower).alias("first_day"), F.min(upper).alias("last_day")
    )

    first, last = map(F.col, RANGE_COLUMNS)
    is_valid = first <= last
    return bounds.select(
        "view_id",
        *passthrough_cols,
        F.when(is_valid, "ok")
        .when(~is_valid, "empty")
        .otherwise("malformed")
        .alias("status"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in RANGE_COLUMNS),
        F.when(is_valid, F.concat_ws("/", format_day(first), format_day(last))).alias(
            "label"
        ),
    )


def trends_per_view(
    views: DataFrame, country_totals: DataFrame, default_country: str
) -> DataFrame:
    """Return the daily case and death series for each view.

    The join key is (country, week). This reduces skew from the most viewed country and compares
    each view only with the weeks it overlaps.
    """
    first, last = map(F.col, RANGE_COLUMNS)
    daily_totals = country_totals.withColumn("week", week_start(DAY))
    valid_views = resolve_ranges(views, "country").filter(F.col("status") == "ok")
    return (
        with_dates(valid_views, week_start(first), last, daily_totals.select("week"))
        .withColumn("week", F.explode("dates"))
        .withColumn("country", F.coalesce("country", F.lit(default_country)))
        .join(daily_totals, ["country", "week"])
        .filter(F.col(DAY).between(first, last))
        .withColumns({name: F.col(name).cast("long") for name in MEASURES})
        .select("view_id", F.col(DAY).alias("time"), *MEASURES)
    )


def top_regions_per_range(
    views: DataFrame, regional: DataFrame, k: int = TABLE_ROWS
) -> DataFrame:
    """Return the top ``k`` regions by cases and the ``views`` count per distinct date range."""
    valid_views = resolve_ranges(views).filter(F.col("status") == "ok")
    ranges = valid_views.groupBy(*RANGE_COLUMNS).agg(F.count("*").alias("views"))
    ranked = top_k_per_range(regional, ranges, "region", "confirmed", k)
    return ranked.select(*RANGE_COLUMNS, "views", "rank", "region", "metric")
