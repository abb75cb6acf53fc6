"""Test query scalability: scan pruning, shuffle counts and bounded group sizes."""

import re
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caseatlas.catalog import all_queries
from caseatlas.dashboard.trends import smoothed_trends
from caseatlas.days import DATED, DayRange
from caseatlas.models.waves import find_waves
from caseatlas.operators.joins import with_group_totals
from caseatlas.operators.series import partitioned_case_series
from caseatlas.operators.summaries import country_summary, daily_cases
from caseatlas.plans.replay import split_by_load_month
from caseatlas.quality.timelines import apply_corrections, find_spikes, spread_over_gaps
from caseatlas.session import shared_folder
from caseatlas.sinks.day_table import DayTable
from tests.compare import sorted_rows
from tests.samples import MAX_INT, day, make_dataframe, report


@pytest.fixture
def explain(capsys):
    def get_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def run(spark, small_data):
    return lambda name: all_queries()[name](spark, small_data)


def steps(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}$", plan, re.MULTILINE))


def test_cleaning_filters_are_pushed_down_to_scan(explain, run):
    pushed_filters = re.search(
        "PushedFilters: .*", explain(run("agg_place_day"))
    ).group()
    assert "Not(EqualTo(country_region,Worldwide))" in pushed_filters
    assert (
        "GreaterThanOrEqual(confirmed_change,0), GreaterThanOrEqual(deaths_change,0)"
        in pushed_filters
    )


def test_serving_load_prunes_partitions_and_columns(spark, explain, tmp_path):
    daily_table = DayTable(spark, tmp_path)
    daily_table.append(make_dataframe(spark, [report(d) for d in (1, 2, 3)]))
    totals_df = country_summary(daily_table.read(DayRange(day(3))))
    assert ["updated=2024-01-03" in file for file in totals_df.inputFiles()] == [True]
    assert (
        "<country_region:string,confirmed_change:bigint,deaths_change:bigint>"
        in explain(totals_df)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("preview_daily", 0),
        ("source_to_top_regions", 1),
        ("weekly_map_frames", 1),
        ("snapshot_diff", 1),
        ("hierarchy_reconcile", 1),
        ("place_trends_smoothed", 2),
        ("absorb_corrections", 2),
        ("report_spikes", 2),
        ("death_lag_fit", 2),
        ("epidemic_waves", 2),
    ],
)
def test_shuffle_budget(explain, run, name, shuffles):
    assert steps(explain(run(name)), "Exchange") == shuffles


@pytest.mark.parametrize("name", ["top_regions_every_day", "top_divisions_per_country"])
def test_group_rankings_apply_partial_limit_before_shuffle(explain, run, name):
    assert "row_number(), 10, Partial" in explain(run(name))


@pytest.mark.parametrize(
    "name", ["view_trends", "fill_positions", "approx_heavy_regions"]
)
def test_plan_has_no_cartesian_join_or_forced_broadcast(explain, run, settings, name):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search("Cartesian|NestedLoop|Broadcast", explain(run(name)))


def test_group_totals_distribute_skewed_group_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(8000).withColumn("group", F.when(F.col("id") < 10, "small"))
    totals_df = with_group_totals(
        df, ["group"], "id", size=(F.sum, F.lit(1)), first=(F.min, "id")
    )
    partition_counts = (
        totals_df.groupBy(F.spark_partition_id(), "group", "size", "first")
        .count()
        .collect()
    )
    assert {row[1:4] for row in partition_counts} == {
        ("small", 10, 0),
        (None, 7990, 10),
    }
    assert max(row["count"] for row in partition_counts) < 1500


@pytest.mark.parametrize(
    "operator",
    [
        partial(find_waves, days=DATED),
        partial(smoothed_trends, days=DATED),
        partial(spread_over_gaps, days=DATED),
        apply_corrections,
        find_spikes,
    ],
)
def test_partition_count_scales_with_number_of_places(spark, explain, operator):
    reports_df = spark.range(50_000_000).select(
        F.expr("string(id div 1000000)").alias("country_region"),
        F.expr("string(id div 10000)").alias("admin_region_1"),
        F.expr("string(id div 100)").alias("admin_region_2"),
        F.date_add(F.lit(day(1)), F.expr("int(id % 100)")).alias("updated"),
        F.lit(5).alias("confirmed_change"),
        F.lit(0).alias("deaths_change"),
    )
    shuffles = re.findall(
        r"hashpartitioning\(.*, (\d+)\), (\w+)", explain(operator(reports_df))
    )
    assert min(int(num_partitions) for num_partitions, _ in shuffles) >= 200
    # With any other shuffle origin, AQE would coalesce partitions based on their compressed size.
    assert {origin for _, origin in shuffles} == {"REPARTITION_BY_NUM"}


def test_case_series_aggregates_daily_reports_across_partitions(spark):
    rows = [
        report(1, MAX_INT, "A", None, None),
        report(1, 2, "A", "", None),
        report(2, None),
    ] * 20
    reports_df = make_dataframe(
        spark, [*rows, report(None, 3, None), report(1, -4)]
    ).repartition(7)
    series_df = partitioned_case_series(reports_df)
    expected_df = daily_cases(reports_df)
    assert (series_df.schema, sorted_rows(series_df)) == (
        expected_df.schema,
        sorted_rows(expected_df),
    )


def test_split_by_load_month_writes_without_buffering_entire_partition(spark):
    shared_dir = Path(shared_folder(spark))
    batch = pa.record_batch({"load_time": [day(1), day(40), None] * 10_000})

    def generate_batches(_):
        # Yield enough data to exceed the buffers between Python and the writer.
        yield from [batch] * 200
        if not any(shared_dir.glob("*/_temporary/**/delivery=*")):
            raise RuntimeError("all rows were read before any was written")

    df = spark.range(1, numPartitions=1).mapInArrow(generate_batches, "load_time date")
    assert [month_df.count() for month_df in split_by_load_month(df)] == [2_000_000] * 3


def test_large_date_partition_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    df = spark.range(0, 1_600_000, numPartitions=8).withColumn("updated", F.lit(day(1)))
    DayTable(spark, tmp_path, df.schema, sort_by=["id"]).append(df)
    assert len(list(tmp_path.glob("updated=2024-01-01/*.parquet"))) == 8


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("sort_reports", "updated", False),
    ],
)
def test_query_output_is_sorted(spark, awkward_data, name, column, descending):
    values = [row[column] for row in all_queries()[name](spark, awkward_data).collect()]
    assert len(set(values)) > 1
    assert values == sorted(values, reverse=descending)
