"""Table maintenance beyond date range overwrites: upserts, deduplication and change detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseatlas.functions.hashing import row_hash
from caseatlas.operators.cleaning import clean, filter_valid_reports
from caseatlas.operators.conform import conform
from caseatlas.operators.summaries import country_summary
from caseatlas.schema import COUNTRY, DAY, MEASURES, REGIONAL, require_report_columns
from caseatlas.session import materialize
from caseatlas.sinks.day_table import DayTable
from caseatlas.sinks.versioned_table import VersionedTable


def merge_country_totals(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge totals into one row per day and country, preferring ``source`` over ``target``.

    ``action`` is ``inserted``, ``updated``, ``unchanged``, or ``kept`` if there is no matching
    source row. If ``target`` has an ``id`` column, it is first deduplicated to the most recently
    loaded row per key.
    """
    keys = [DAY, "country"]
    measures = F.struct("death", "confirmed")
    if "id" in target.columns:
        target = target.groupBy(*keys).agg(
            *(F.max_by(name, "id").alias(name) for name in MEASURES)
        )
    joined = target.select(*keys, measures.alias("old")).join(
        source.select(*keys, measures.alias("new")), keys, "full"
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "kept")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    merged = joined.withColumns({"figures": F.coalesce("new", "old"), "action": action})
    return merged.select(*keys, "figures.*", "action")


def upsert_country_totals(snapshot: DataFrame, table: VersionedTable) -> None:
    """Upsert the snapshot totals that conform to the serving schema, without deleting any keys.

    The result is published as a new version, so the old one stays readable if the merge fails.
    """
    source = conform(
        country_summary(filter_valid_reports(require_report_columns(snapshot))), COUNTRY
    ).fitting
    table.publish(merge_country_totals(table.read(), source))


def deduplicate_regional(regional: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only by id, keeping the lowest; ``removed`` counts the rest.

    Rows with different measures are retained, because two places can share a region label.
    """
    deduplicated = regional.groupBy(*REGIONAL.columns).agg(
        F.min("id").alias("id"), (F.count("*") - 1).alias("removed")
    )
    return deduplicated.select("id", *REGIONAL.columns, "removed")


def _day_fingerprints(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fingerprint each day by its row count and two sums of 64-bit row hashes.

    The fingerprint is independent of row order but sensitive to duplicates.
    """
    sums = (
        F.sum(row_hash(columns, seed).cast("decimal(20, 0)")).alias(f"hash_{seed}")
        for seed in (1, 2)
    )
    return df.groupBy(DAY).agg(
        F.struct(F.count("*").alias("rows"), *sums).alias("fingerprint")
    )


def compare_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each day as ``added``, ``removed``, ``replaced`` or ``kept``.

    Days are compared by fingerprints over all columns of ``after``, so each input is scanned once
    and its rows are not shuffled.
    """
    old = _day_fingerprints(before, after.columns).withColumnRenamed(
        "fingerprint", "old"
    )
    new = _day_fingerprints(after, after.columns).withColumnRenamed(
        "fingerprint", "new"
    )
    action = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old") == F.col("new"), "kept")
        .otherwise("replaced")
    )
    return old.join(new, DAY, "full").select(
        DAY,
        action.alias("action"),
        F.coalesce("old.rows", F.lit(0)).alias("rows_before"),
    )


def reload_changed_days(snapshot: DataFrame, daily_table: DayTable) -> DataFrame:
    """Overwrite only the changed day partitions, regardless of age, and return the comparison.

    ``daily_table`` must be opened with the snapshot's schema, so that every column is compared.
    """
    cleaned = clean(require_report_columns(snapshot))
    comparison = materialize(compare_days(daily_table.read(), cleaned))
    changed = comparison.filter(F.col("action") != "kept")
    daily_table.replace(
        cleaned.join(changed, DAY, "left_semi"), daily_table.days_in(changed)
    )
    return comparison
