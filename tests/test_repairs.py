"""Test data repairs on small series whose expected results can be verified by hand."""

import random

from caseatlas.days import DATED
from caseatlas.quality.differences import compute_country_losses
from caseatlas.quality.positions import impute_positions, build_position_history
from caseatlas.quality.repaired import repair_country_cases
from caseatlas.quality.timelines import apply_corrections, spread_over_gaps
from tests.compare import assert_rows
from tests.samples import NAN, day, make_dataframe, make_timestamp, report


def by_day(df, column) -> list:
    return [row[column] for row in df.orderBy("updated").collect()]


def test_correction_is_subtracted_from_most_recent_prior_days(spark):
    rows = [report(d, cases) for d, cases in enumerate([5, 3, 2, -4, 6], 1)]
    assert by_day(apply_corrections(make_dataframe(spark, rows)), "adjusted") == [
        5,
        1,
        0,
        0,
        6,
    ]


def test_correction_exceeding_prior_cases_carries_forward(spark):
    rows = [report(d, cases) for d, cases in enumerate([2, -5, 1, 6], 1)]
    assert by_day(apply_corrections(make_dataframe(spark, rows)), "adjusted") == [
        0,
        0,
        0,
        4,
    ]


def test_backlog_is_distributed_over_gap_as_integer_counts(spark):
    result = spread_over_gaps(
        make_dataframe(spark, [report(1, 4), report(4, 11), report(5, 1)]), DATED
    )
    assert by_day(result, "spread") == [4, 3, 4, 4, 1]
    assert by_day(result, "reported") == [4, None, None, 11, 1]


def test_imputes_position_from_nearest_hierarchy_level_without_lookahead(spark):
    def make_report(latitude, day_number, *place, **columns):
        return report(day_number, 1, "Arda", *place, latitude=latitude, **columns)

    donors = [
        make_report(1.0, 2),
        make_report(2.0, 3, "North"),
        make_report(3.0, 4, "North", "Lake"),
        make_report(4.0, 5, "North"),
    ]
    missing_positions = [
        make_report(NAN, d, "North", "Lake", id=100 + d) for d in (1, 2, 3, 5, 5)
    ]
    assert_rows(
        impute_positions(make_dataframe(spark, donors + missing_positions)).drop(
            "longitude"
        ),
        [
            (101, "none", None),
            (102, "country", 1.0),
            (103, "division", 2.0),
            (105, "place", 3.0),
        ],
    )


def test_position_history_opens_new_interval_on_revert_and_skips_invalid_positions(
    spark,
):
    rows = [
        report(d, latitude=lat) for d, lat in enumerate([1.0, NAN, 1.0, 2.0, 1.0], 1)
    ]
    history_df = build_position_history(make_dataframe(spark, rows)).select(
        "valid_from", "valid_to", "days_seen"
    )
    assert_rows(
        history_df, [(day(1), day(4), 2), (day(4), day(5), 1), (day(5), None, 1)]
    )


def test_classifies_each_type_of_snapshot_data_loss(spark):
    old = [
        report(d, 50, name)
        for name in ("missing", "lost_days", "lost_cases")
        for d in (1, 2)
    ]
    new = [
        report(1, 100, "lost_days"),
        report(1, 60, "lost_cases"),
        report(2, 47, "lost_cases"),
    ]
    old += [
        report(1, 100, "ok"),
        report(1, 50, "lost_rows"),
        report(1, 50, "lost_rows"),
    ]
    new += [report(1, 98, "ok"), report(1, 100, "lost_rows"), report(1, 1, "new")]
    verdicts = compute_country_losses(
        make_dataframe(spark, old), make_dataframe(spark, new)
    ).collect()
    assert [row.verdict == row.country_region for row in verdicts] == [True] * 6


def test_added_day_does_not_mask_missing_day(spark):
    old = [report(d, 5, name) for name in ("Arda", "Bree") for d in range(1, 91)]
    new = [
        report(d, 5, name) for name in ("Arda", "Bree") for d in range(1, 92) if d != 88
    ]
    losses_df = compute_country_losses(
        make_dataframe(spark, old), make_dataframe(spark, new)
    )
    expected = [("lost_days", "2024-03-28", 1, 5)] * 2
    assert_rows(
        losses_df.select("verdict", "lost_days", "lost_rows", "lost_cases"), expected
    )


def test_cases_imputed_from_divisions_are_subtracted_from_next_parent_report(spark):
    rows = [report(d, 10, "Weekly", "North") for d in range(1, 15)]
    rows += [report(d, 70, "Weekly") for d in (7, 14)]
    rows += [
        report(1, 10, "Unparented", "North"),
        report(1, 5, "Unparented", None, "Lake"),
    ]
    rows += [report(d, 4, "Nested", "North", "Lake") for d in (1, 2, 3, 4)]
    rows += [report(2, 9, "Nested", "North"), report(3, 6, "Nested")]
    repaired_df = repair_country_cases(make_dataframe(spark, rows)).cache()
    assert by_day(repaired_df.filter("country = 'Weekly'"), "confirmed") == [10] * 14
    assert by_day(repaired_df.filter("country = 'Unparented'"), "confirmed") == [15]
    assert by_day(repaired_df.filter("country = 'Nested'"), "confirmed") == [4, 2, 0, 4]


def test_repaired_daily_cases_sum_to_national_net_total(spark):
    rng = random.Random(1)
    places = [
        ("Arda",),
        ("Arda", "North"),
        ("Arda", "North", "Lake"),
        ("Arda", "East", "Hill"),
    ]
    rows = [
        report(d, rng.randint(-5, 40), *place)
        for place in places
        for d in rng.sample(range(1, 60), 25)
    ]
    national = [row for row in rows if "admin_region_1" not in row]
    repaired = repair_country_cases(make_dataframe(spark, rows)).collect()
    daily_counts = [
        row.confirmed
        for row in repaired
        if row.updated <= max(r["updated"] for r in national)
    ]
    assert sum(daily_counts) == sum(row["confirmed_change"] for row in national)
    assert min(daily_counts) >= 0


def test_position_imputation_salts_country_join(spark):
    missing_positions = [
        report(1, 1, "Arda", f"Town {i}", latitude=None) for i in range(500)
    ]
    imputed_df = impute_positions(
        make_dataframe(spark, [report(1), *missing_positions])
    )
    plan = imputed_df._jdf.queryExecution().optimizedPlan().toString()
    assert ["slice#" in line for line in plan.splitlines() if "Join" in line] == [True]
    assert_rows(imputed_df.groupBy("origin").count(), [("country", 500)])


def test_repaired_totals_count_each_case_once_under_canonical_name(spark):
    # The misspellings are synthetic test data.
    rows = [
        report(1, 10, "Arda", load_time=make_timestamp(1)),
        report(1, 12, "ARDA ", load_time=make_timestamp(2)),
        report(1, 7, "Arda", "North"),
        report(2, -3, "Arda"),
        report(3, 4, "Arda", "North"),
        report(3, 5, "Arda", "East", deaths_change=None),
        report(3, 2, "Arda", "East", "Lake"),
        *(
            report(1, 999, name)
            for name in ("Worldwide", "Worldwide", "worldwide", None)
        ),
        report(None, 999, "Arda"),
    ]
    assert_rows(
        repair_country_cases(make_dataframe(spark, rows)),
        [(day(1), "Arda", 0, 9), (day(2), "Arda", 0, 0), (day(3), "Arda", 1, 9)],
    )
