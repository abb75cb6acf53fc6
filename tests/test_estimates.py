"""Tests that compare approximate aggregates with exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from caseatlas.estimates import queries, sketches
from tests.compare import sorted_rows, run_sql
from tests.samples import make_dataframe, report


@pytest.fixture(params=["large_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def check_percentiles(result, sorted_values, percentiles, tolerance):
    values_by_key = {tuple(key): values for *key, values in sorted_rows(sorted_values)}
    rows = sorted_rows(result)
    assert [row[:-2] for row in rows] == [
        (*key, percentile) for key in values_by_key for percentile in percentiles
    ]
    for *key, percentile, group_size, estimate in rows:
        values, quantile = values_by_key[tuple(key)], percentile / 100
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert group_size == len(values)
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + tolerance) * group_size + 1
        assert upper_rank >= (quantile - tolerance) * group_size - 1


def test_approx_thresholds_are_within_rank_error_bound(spark, data_dir):
    totals_sql = """
        SELECT week, measure, list(total ORDER BY total) FROM (
          SELECT date_trunc('week', updated)::DATE AS week, measure, sum(value)::BIGINT AS total
          FROM (UNPIVOT regional_based ON confirmed, death INTO NAME measure VALUE value)
          GROUP BY week, measure, region, latitude, longitude
        )
        WHERE total > 0 GROUP BY ALL
    """
    result = queries.approx_band_thresholds(spark, data_dir)
    check_percentiles(result, run_sql(totals_sql, data_dir), (30, 50, 70, 90), 0.005)


def test_approx_delays_are_within_rank_error_bound(spark, data_dir):
    delays_sql = """
        SELECT country_region,
          list_sort(list(floor(epoch(load_time - updated::TIMESTAMP) / 60)::BIGINT))
        FROM reports
        WHERE country_region IS NOT NULL AND updated IS NOT NULL AND load_time IS NOT NULL
        GROUP BY ALL
    """
    result = queries.approx_report_delay(spark, data_dir)
    check_percentiles(result, run_sql(delays_sql, data_dir), (50, 90, 99), 0.002)


def test_approx_place_counts_are_within_tolerance_for_all_grouping_sets(
    spark, data_dir
):
    exact_sql = """
        SELECT country_region, date_trunc('week', updated)::DATE AS week, count(DISTINCT place)
        FROM (SELECT *, (country_region, admin_region_1, admin_region_2) AS place FROM reports)
        WHERE country_region IS NOT NULL AND updated IS NOT NULL
        GROUP BY CUBE (country_region, week)
    """
    estimates = sorted_rows(queries.approx_reporting_places(spark, data_dir))
    for estimate, expected in zip(
        estimates, sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2] == pytest.approx(expected[2], rel=0.05, abs=1)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    town_col = F.explode(F.sequence(F.lit(1), F.lit(200_000)).cast("array<string>"))
    weekly_df = sketches.place_sketches(
        make_dataframe(spark, [report(1)]).withColumn("admin_region_2", town_col)
    )
    assert len(weekly_df.first().sketch) < 20_000
    assert sketches.count_places(weekly_df).first().places == pytest.approx(
        200_000, rel=0.03
    )
