"""Test model fits against known parameters and forecasts against a holdout week."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseatlas.days import DATED, DayRange
from caseatlas.defaults import LAST_WEEK_END
from caseatlas.models import fits, forecasts, queries
from caseatlas.models.nowcast import estimate_final_totals
from caseatlas.models.transmission import (
    serial_interval_weights,
    reproduction_numbers,
    weekday_seasonality_factors,
)
from caseatlas.models.waves import find_waves
from caseatlas.sources.tables import read_table
from tests.compare import assert_rows, sorted_rows, run_sql
from tests.samples import (
    MAX_INT,
    day,
    make_dataframe,
    make_timestamp,
    regional_row,
    report,
)


def test_forecast_outperforms_last_week_baseline(spark, large_data):
    result = queries.forecast_next_week(spark, large_data).toPandas()
    log_cases = np.log1p(result[["forecast", "last_week", "actual"]])
    assert len(result) >= 2000
    errors = log_cases.sub(log_cases.actual, axis=0).abs().mean()
    assert errors.forecast <= 0.95 * errors.last_week


def test_band_warnings_meet_auc_threshold_and_outperform_constant_baseline(
    spark, large_data
):
    result = queries.band_rise_warning(spark, large_data).toPandas()
    positives, negatives = (
        result.probability[result.rose == label].to_numpy() for label in (True, False)
    )
    area_under_curve = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert area_under_curve >= 0.85
    assert ((result.probability - result.rose) ** 2).mean() < result.rose.var(ddof=0)


def test_forecast_covers_last_week_places_on_edge_case_data(spark, awkward_data):
    result = queries.forecast_next_week(spark, awkward_data).toArrow()
    expected_sql = """
        SELECT country_region, admin_region_1, admin_region_2,
          sum(confirmed_change) FILTER (updated <= '2024-03-24')::BIGINT AS last_week,
          coalesce(sum(confirmed_change) FILTER (updated > '2024-03-24'), 0)::BIGINT
        FROM reports
        WHERE updated BETWEEN '2024-03-18' AND '2024-03-31'
          AND country_region <> 'Worldwide' AND confirmed_change >= 0 AND deaths_change >= 0
        GROUP BY ALL HAVING last_week IS NOT NULL
    """
    assert_rows(
        result.drop_columns("forecast"),
        sorted_rows(run_sql(expected_sql, awkward_data)),
    )
    assert all(0 <= forecast < math.inf for forecast in result["forecast"].to_pylist())


def test_band_warnings_cover_regions_below_top_band_on_edge_case_data(
    spark, awkward_data
):
    result = queries.band_rise_warning(spark, awkward_data).toArrow()
    expected_sql = """
        SELECT region, len(list_filter([100, 1000, 5000, 10000], lambda t: this >= t)) AS band,
          len(list_filter([100, 1000, 5000, 10000], lambda t: next >= t)) > band
        FROM (
          SELECT region, sum(confirmed) FILTER (updated <= '2024-03-24') AS this,
            sum(confirmed) FILTER (updated > '2024-03-24') AS next
          FROM regional_based WHERE updated BETWEEN '2024-03-18' AND '2024-03-31' GROUP BY region
        )
        WHERE this < 10000
    """
    assert_rows(
        result.drop_columns("probability"),
        sorted_rows(run_sql(expected_sql, awkward_data)),
    )
    assert all(
        0 <= probability <= 1 for probability in result["probability"].to_pylist()
    )


@pytest.mark.parametrize(
    ("predict", "table", "outcome"),
    [
        (forecasts.forecast_cases, "reports", "actual"),
        (forecasts.band_rise_odds, "regional_based", "rose"),
    ],
)
def test_rows_after_cutoff_do_not_leak_into_predictions(
    spark, small_data, predict, table, outcome
):
    full_df = read_table(spark, small_data, table)
    history_df = full_df.where(F.col("updated") <= LAST_WEEK_END).repartition(3)
    with_future, without_future = (
        predict(df, LAST_WEEK_END) for df in (full_df, history_df)
    )
    assert sorted_rows(with_future.drop(outcome)) == sorted_rows(
        without_future.drop(outcome)
    )


@pytest.mark.parametrize("weeks", [1, 2, 5])
def test_constant_history_predicts_no_change(spark, weeks):
    days = range(1, 7 * weeks + 1)
    cutoff = day(7 * weeks)
    prediction = forecasts.forecast_cases(
        make_dataframe(spark, [report(d, 2) for d in days]), cutoff
    ).first()
    assert prediction.forecast == pytest.approx(14)
    regional_df = make_dataframe(
        spark, [regional_row(d, 2) for d in days], "regional_based"
    )
    assert forecasts.band_rise_odds(regional_df, cutoff).first().probability <= 0.5


def test_growth_fit_recovers_doubling_and_flat_rates(spark):
    rows = [report(d, 2**d - 1, "Doubling") for d in range(1, 17) if d != 5]
    rows += [report(d, 9, "Flat") for d in range(1, 15)]
    rows += [report(d, 9, "Too short") for d in range(1, 14)]
    result = fits.fit_growth_rates(
        make_dataframe(spark, rows), DayRange(day(1), day(16))
    )
    expected = [
        ("Doubling", None, None, 15, 2.0, 2.0**16),
        ("Flat", None, None, 14, 1.0, 10.0),
    ]
    assert_rows(result, expected)


def test_lag_fit_recovers_known_lag_and_breaks_ties_by_smallest_lag(spark):
    rng = random.Random(4)
    cases = {d: rng.randrange(50) * 20 for d in range(-20, 61)}
    rows = [
        regional_row(d, cases[d], "Lagging", death=cases[d - 13] // 20)
        for d in range(1, 61)
    ]
    rows += [regional_row(d, 50, "Flat", death=5) for d in range(1, 61)]
    rows += [regional_row(30, 0, "No cases", death=500)]
    result = fits.fit_death_lags(
        make_dataframe(spark, rows, "regional_based"), DayRange(day(22), day(60))
    )
    assert_rows(result.drop("deaths"), [("Lagging", 13, 0.05), ("Flat", 0, 0.1)])


def test_nowcast_scales_by_historical_revision_factor_for_report_age(spark):
    files = [
        {"file_id": d, "modified_at": make_timestamp(d), "is_complete": True}
        for d in (3, 10)
    ]
    rows = [report(3, 10, file_id=3), report(3, 25, file_id=10)]
    rows += [
        report(10, 4, file_id=10),
        report(9, 6, file_id=10),
        report(11, 1, file_id=10),
    ]
    result = estimate_final_totals(
        make_dataframe(spark, files, "snapshot_files"),
        make_dataframe(spark, rows, "snapshot_rows"),
    )
    assert_rows(
        result, [(day(10), "Arda", 4, 2.5, 10.0), (day(9), "Arda", 6, 1.0, 6.0)]
    )


def two_waves(on: int) -> float:
    """Return cases for day `on` of a curve with peaks on days 20 and 65 and a trough near day 42."""
    return 200 * math.exp(-(((on - 20) / 9) ** 2)) + 400 * math.exp(
        -(((on - 65) / 9) ** 2)
    )


def test_detects_synthetic_waves_across_reporting_patterns(spark):
    rng, days = random.Random(5), range(1, 91)
    patterns = {
        "Noisy": {d: two_waves(d) * rng.uniform(0.7, 1.3) for d in days},
        "Weekends off": {d: two_waves(d) * (d % 7 not in (0, 6)) for d in days},
        "Weekly": {d: sum(map(two_waves, range(d - 6, d + 1))) for d in days[1::7]},
        "Glitch": {d: MAX_INT if d == 42 else two_waves(d) for d in days},
        "Pause": {d: two_waves(d) for d in days if not 69 <= d <= 74},
    }
    rows = [
        report(d, int(n), name)
        for name, cases in patterns.items()
        for d, n in cases.items()
    ]
    waves = find_waves(make_dataframe(spark, rows), DATED).orderBy("wave").collect()
    for name, cases in patterns.items():
        first, second = (wave for wave in waves if wave.country_region == name)
        assert day(16) <= first.peak_day <= day(24), name
        assert day(35) <= first.end_day < second.start_day <= day(52), name
        assert day(61) <= second.peak_day <= day(72), name
        assert first.subsided and second.subsided, name
        assert first.confirmed + second.confirmed == sum(map(int, cases.values())), name


def test_wave_detection_ignores_low_counts_and_marks_rising_wave_as_ongoing(spark):
    rows = [report(d, d % 3, "Trickle") for d in range(1, 60)]
    rows += [report(d, d, "Rising") for d in range(1, 60)]
    rows += [
        report(None, 500, "Undated"),
        report(1, -500, "Corrected"),
        report(1, 500, None),
    ]
    rows += [report(9, 500, "Seen once")]
    waves_df = find_waves(make_dataframe(spark, rows), DATED)
    summary_df = waves_df.select(
        "country_region", "wave", "start_day", "end_day", "subsided"
    )
    assert_rows(summary_df, [("Rising", 1, day(1), day(59), False)])


def test_recovers_reproduction_number_of_simulated_epidemic(spark):
    cases = dict.fromkeys(range(1, 15), 10_000)
    for d in range(15, 41):
        cases[d] = int(
            1.3
            * sum(cases[d - lag] * w for lag, w in serial_interval_weights().items())
        )
    reports_df = make_dataframe(spark, [report(d, count) for d, count in cases.items()])
    estimates = reproduction_numbers(reports_df, DATED).orderBy("updated").collect()
    assert [row.updated for row in estimates] == [day(d) for d in range(21, 41)]
    assert [row.r for row in estimates] == pytest.approx([1.3] * 20, rel=1e-3)


def test_reproduction_number_is_robust_to_reporting_gap_and_backlog(spark):
    rows = [report(d, 900 if d == 39 else 100) for d in range(1, 61) if not 30 < d < 39]
    estimates = reproduction_numbers(make_dataframe(spark, rows), DATED).collect()
    assert [row.r for row in estimates] == pytest.approx([1] * 40, rel=0.05)


def test_weekday_seasonality_captures_weekend_dip_despite_outlier(spark):
    weekday_cases = [12, 12, 12, 12, 12, 5, 5]
    rows = [
        report(d, MAX_INT if d == 20 else weekday_cases[(d - 1) % 7])
        for d in range(1, 50)
    ]
    factors_df = weekday_seasonality_factors(make_dataframe(spark, rows), DATED).select(
        "weekday", "factor"
    )
    assert_rows(
        factors_df,
        [(weekday, cases / 10) for weekday, cases in enumerate(weekday_cases)],
    )
