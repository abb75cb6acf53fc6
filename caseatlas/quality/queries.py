"""Data quality reports on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseatlas.days import DayRange
from caseatlas.defaults import FIRST_DAY, HISTORY, TODAY
from caseatlas.quality import (
    audit,
    differences,
    hierarchy,
    names,
    positions,
    revisions,
    timelines,
)
from caseatlas.quality.repaired import repair_country_cases
from caseatlas.session import new_workspace
from caseatlas.sinks.versioned_table import VersionedTable, published
from caseatlas.sources.tables import read_downloads, read_table


def cleaning_audit(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY
) -> DataFrame:
    """Summarize which rows the daily load keeps or drops and why, quarantining the dropped rows."""
    quarantine = VersionedTable(spark, new_workspace(spark) / "dropped_reports")
    return audit.audit_cleaning(
        read_table(spark, data_dir, "reports"), start, quarantine
    )


def snapshot_profile(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Profile the required columns in the current and previous snapshots."""

    def profile_table(snapshot: str, table: str) -> DataFrame:
        column_stats = audit.profile_columns(read_table(spark, data_dir, table), today)
        return column_stats.select(F.lit(snapshot).alias("snapshot"), "*")

    return profile_table("current", "reports").unionByName(
        profile_table("prior", "reports_prior")
    )


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places reported more than once for a day, and the resulting overcount of cases."""
    return audit.find_duplicates(read_table(spark, data_dir, "reports"))


def snapshot_diff(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Find measures changed since the previous snapshot, flagging those the refresh will miss."""
    old, new = (
        read_table(spark, data_dir, name) for name in ("reports_prior", "reports")
    )
    return differences.find_changed_measures(old, new, DayRange.looking_back(run_date))


def regional_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored regional table with the current source, per day."""
    regional = read_table(spark, data_dir, "regional_based")
    return differences.compute_drift(regional, read_table(spark, data_dir, "reports"))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the revision history of the measures across successive snapshots."""
    return published(
        revisions.figure_history(*read_downloads(spark, data_dir)), "figure_history"
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age distribution of source changes, for sizing the refresh lookback window."""
    return revisions.change_age_distribution(*read_downloads(spark, data_dir))


def hierarchy_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare world, country and first-level division cases with the sum of the level below."""
    return hierarchy.reconcile_levels(read_table(spark, data_dir, "reports"))


def country_totals_one_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily country totals without double counting, alongside the sum over all levels."""
    return hierarchy.single_level_totals(read_table(spark, data_dir, "reports"))


def label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region labels shared by different places."""
    return names.find_label_collisions(read_table(spark, data_dir, "reports"))


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each country spelling to its canonical form."""
    return names.map_canonical_spellings(read_table(spark, data_dir, "reports"))


def region_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group region labels by shared positions, across renames, misspellings and relocations."""
    return names.find_alias_groups(read_table(spark, data_dir, "regional_based"))


def reporting_gaps(
    spark: SparkSession, data_dir: str, days: DayRange = HISTORY
) -> DataFrame:
    """Find each place's reporting gaps, including those that are still ongoing."""
    return timelines.find_gaps(read_table(spark, data_dir, "reports"), days)


def running_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily case changes that do not match the source's cumulative totals."""
    return timelines.find_total_mismatches(read_table(spark, data_dir, "reports"))


def absorb_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to earlier days to get non-negative daily cases with the same net total."""
    return timelines.apply_corrections(read_table(spark, data_dir, "reports"))


def report_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes from backlogs or data errors that would distort the maps and rankings."""
    return timelines.find_spikes(read_table(spark, data_dir, "reports"))


def position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a place dimension with the validity period of each position."""
    return published(
        positions.build_position_history(read_table(spark, data_dir, "reports")),
        "places",
    )


def fill_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a position for each report that would otherwise be plotted at (0, 0)."""
    return positions.impute_positions(read_table(spark, data_dir, "reports"))


def snapshot_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the new snapshot for lost rows or cases per country, as a pre-load validation."""
    old, new = (
        read_table(spark, data_dir, name) for name in ("reports_prior", "reports")
    )
    return differences.compute_country_losses(old, new)


def spread_backlogs(
    spark: SparkSession, data_dir: str, days: DayRange = HISTORY
) -> DataFrame:
    """Distribute each report's cases evenly over the days that it covers."""
    return timelines.spread_over_gaps(read_table(spark, data_dir, "reports"), days)


def country_totals_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily country cases after resolving spellings, duplicates, corrections and levels."""
    return repair_country_cases(read_table(spark, data_dir, "reports"))
