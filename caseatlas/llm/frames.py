"""Skew-resistant ``DataFrame`` helpers that stay distributed when one key has most of the rows."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseatlas.session import materialize

# Number of salt buckets that a hot key is spread across.
SALT_BUCKETS = 1024
# Maximum number of 64-bit values to broadcast: 16 MB, or about 100 MB as a hash table.
BROADCAST_NUMBERS = 2_000_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name.lower() in existing:
        name += "_"
    return name


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def salt_bucket(
    salt_by: Column | str, n_buckets: Column | int = SALT_BUCKETS
) -> Column:
    return F.pmod(F.xxhash64(salt_by), F.lit(n_buckets)).cast("int")


def broadcast_if_small(
    df: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table if its value count is small enough.

    This avoids shuffling the texts. Larger tables use a shuffle join, with the same result.
    """
    width = F.lit(len(df.columns)) if values_per_row is None else values_per_row
    n_values = df.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(df) if n_values <= BROADCAST_NUMBERS else df


def left_join_null_safe(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join the non-key columns of ``lookup`` to ``df`` using null-safe key equality."""
    struct_col = unique_column_name(df, "found")
    right = lookup.select(F.struct(*lookup.columns).alias(struct_col))
    condition = reduce(
        lambda a, b: a & b,
        (F.col(key).eqNullSafe(F.col(struct_col)[key]) for key in keys),
    )
    value_cols = {
        name: F.col(struct_col)[name] for name in lookup.columns if name not in keys
    }
    return df.join(right, condition, "left").withColumns(value_cols).drop(struct_col)


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Like ``left_join_null_safe``, but for a join key that may be heavily skewed in ``df``.

    Rows are salted by hashing ``salt_by``. Each distinct (key, salt) pair is looked up once and
    joined back on both columns, which spreads a hot key across tasks.
    """
    salt_col = unique_column_name(df, "slice")
    salted = df.withColumn(salt_col, salt_bucket(salt_by))
    salted_lookup = left_join_null_safe(
        salted.select(key, salt_col).distinct(), lookup, [key]
    )
    return left_join_null_safe(salted, salted_lookup, [key, salt_col]).drop(salt_col)


def with_exclusive_cumsum(
    df: DataFrame,
    name: str,
    amount: Column,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, excluding the current row.

    Range partitioning splits large groups. Each partition computes its own running sum and adds the
    subtotals of the preceding partitions. The partitioned rows are materialized first, because the
    range boundaries are sampled and could change if a lost task were recomputed.
    """
    partition_col = unique_column_name(df, "part")
    offset_col = unique_column_name(df, "base")
    partitioned = df.repartitionByRange(*keys, *order_cols).withColumn(
        partition_col, F.spark_partition_id()
    )
    partitioned = materialize(partitioned)

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by or [F.lit(0)]).orderBy(*order_by)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    subtotals = partitioned.groupBy(*keys, partition_col).agg(
        F.sum(amount).alias(offset_col)
    )
    offsets = subtotals.withColumn(
        offset_col, sum_preceding(F.col(offset_col), keys, [partition_col])
    )
    total = F.col(offset_col) + sum_preceding(
        amount, [*keys, partition_col], order_cols
    )
    return (
        left_join_null_safe(partitioned, offsets, [*keys, partition_col])
        .withColumn(name, total)
        .drop(partition_col, offset_col)
    )


def sample_per_group(
    docs: DataFrame, size: int, group_cols: Sequence[str] = (), seed: int = 0
) -> DataFrame:
    """Sample the ``size`` lowest-hash documents per group, returning ``group_cols`` and ``text``.

    Groups are counted first, so only about twice ``size`` rows per group pass the scan filter.
    The number of groups must be small.
    """
    group = F.xxhash64(F.lit(0), *group_cols).alias("group")
    group_sizes = docs.groupBy(group).count()
    size_map = group_sizes.select(
        F.map_from_entries(F.collect_list(F.struct("group", "count")))
    ).scalar()
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / 2.0**53
    )
    hashed = docs.select(*group_cols, "text", group, uniform_hash.alias("draw"))
    candidates = hashed.filter(
        F.col("draw") * F.try_element_at(size_map, "group") < 2 * size + 50
    )
    rank = F.row_number().over(Window.partitionBy("group").orderBy("draw"))
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= size)
        .select(*group_cols, "text")
    )


def sample_distinct_per_group(
    docs: DataFrame, size: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Like ``sample_per_group``, but sample distinct texts, so duplicates carry no extra weight."""
    group = F.xxhash64(F.lit(0), *group_cols).alias("group")
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    hashed = docs.select(*group_cols, "text", group, uniform_hash.alias("draw"))
    group_sizes = hashed.groupBy("group").agg(F.count_distinct("draw").alias("count"))
    size_map = group_sizes.select(
        F.map_from_entries(F.collect_list(F.struct("group", "count")))
    ).scalar()
    candidates = hashed.filter(
        F.col("draw") * F.try_element_at(size_map, "group") < 2 * size + 50
    )
    rank = F.row_number().over(Window.partitionBy("group").orderBy("draw"))
    ranked = candidates.distinct().withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= size).select(*group_cols, "text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]
