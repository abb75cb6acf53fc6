"""Row filters and projections. Filters use simple comparisons to allow predicate pushdown."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseatlas.days import LOOKBACK_DAYS, DayRange
from caseatlas.schema import CHANGES, WORLD


def filter_date_range(df: DataFrame, days: DayRange) -> DataFrame:
    """Keep rows dated within ``days``."""
    return df.filter(days.covers())


def since(df: DataFrame, start: date) -> DataFrame:
    """Keep rows dated ``start`` or later."""
    return filter_date_range(df, DayRange(start))


def on_date(df: DataFrame, day: date | None = None) -> DataFrame:
    """Keep rows dated ``day``. If ``day`` is None, keep all rows, including those with null dates."""
    return filter_date_range(df, DayRange.single(day))


def filter_lookback(df: DataFrame, as_of: date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Keep rows in the lookback window that a refresh on ``as_of`` reloads."""
    return filter_date_range(df, DayRange.looking_back(as_of, days))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def drop_totals(reports: DataFrame, total_label: str = WORLD) -> DataFrame:
    """Drop global total rows, matched exactly on ``total_label``, and rows with a null country."""
    return reports.filter(F.col("country_region") != total_label)


def non_negative(df: DataFrame, columns: Sequence[str] = CHANGES) -> DataFrame:
    """Keep rows where all ``columns`` are non-null and at least 0."""
    for name in columns:
        df = df.filter(F.col(name) >= 0)
    return df


def for_country(df: DataFrame, country: str, column: str = "country") -> DataFrame:
    """Keep rows for ``country``, bound as a literal so quotes and wildcards are not interpreted."""
    country_col = F.col(column)
    country_lit = F.lit(country)
    # A database collation may ignore case and trailing spaces, so recheck matches byte by byte.
    # Push down a range predicate, because with an equality Spark would optimise that check away.
    is_exact_match = country_col.cast("binary") == country_lit.cast("binary")
    return df.filter(country_col.between(country_lit, country_lit) & is_exact_match)


def drop_zero_totals(df: DataFrame, metric: str = "metric") -> DataFrame:
    """Drop zero or null totals, which a map would render as empty circles."""
    return df.filter(F.col(metric) != 0)


def project(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, in mapping order."""
    return df.select(*(F.col(old).alias(new) for old, new in column_mapping.items()))
