"""Join helpers for nullable keys and skewed groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_SALT_BUCKETS = 4096


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join in which null keys, such as a missing division, match."""
    aliases = {name: f"_right_{name}" for name in keys}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all ``updates`` plus the ``target`` rows that have no matching key in ``updates``."""
    return null_safe_join(target, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, using salting to spread skewed groups across tasks.

    Each aggregation is ``name=(agg_func, column)``, where ``agg_func`` can combine its own partial
    results, such as ``sum``, ``min`` or ``max``. Groups are salted by the hash of ``salt_by``. Only
    one partial aggregate per salt bucket is merged, and results are joined back on keys and salt.
    """
    salted = df.withColumn(
        "_slice", F.pmod(F.xxhash64(salt_by), F.lit(GROUP_SALT_BUCKETS))
    )
    partial_aggregates = salted.groupBy(*keys, "_slice").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    group_totals = partial_aggregates.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return null_safe_join(salted, group_totals, [*keys, "_slice"]).drop("_slice")
