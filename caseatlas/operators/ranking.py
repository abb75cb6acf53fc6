"""Sorting and top-k helpers. Strings sort by code point and nulls come first."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseatlas.schema import DAY, PLACE

TABLE_ROWS = 10
PREVIEW_ROWS = 100

Ordering = Sequence[Column | str]


def descending_order(
    metric: str = "metric", ties: Sequence[str] = ("region",)
) -> Ordering:
    """Order by ``metric`` descending, with tie-breakers that make the ranking deterministic."""
    return [F.desc(metric), *ties]


def order_reports(reports: DataFrame) -> DataFrame:
    """Sort by day and place, matching the daily table's storage order."""
    return reports.orderBy(DAY, *PLACE)


def top_k(
    df: DataFrame, order_by: Ordering, k: int = TABLE_ROWS, offset: int = 0
) -> DataFrame:
    """Return one page of a ranking. Each task keeps only its top rows, avoiding a full sort."""
    return df.orderBy(*order_by).offset(offset).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering, k: int = TABLE_ROWS
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so even a heavily skewed group shuffles only
    ``k`` rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def preview(df: DataFrame, order_by: Ordering, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows. Deterministic if distinct rows never tie on ``order_by``."""
    return top_k(df, order_by, n)
