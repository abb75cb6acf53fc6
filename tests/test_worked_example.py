"""Test cleaning and summary aggregations on 17 hand-written sample reports."""

import pytest
from caseatlas.days import DayRange
from caseatlas.operators.cleaning import clean
from caseatlas.operators.summaries import country_summary, regional_summary
from tests.compare import assert_rows
from tests.samples import NAN, SCHEMAS, day, make_dataframe

REPORTS = [
    (1, day(1), "Arda", None, None, 10.5, 20.25, 5, 0),
    (2, day(2), "Worldwide", None, None, None, None, 999, 99),
    (3, day(2), "Arda", None, None, 10.5, 20.25, 100, 10),
    (4, day(2), "Arda", "North", None, 11.0, 21.0, 60, 6),
    (5, day(2), "Arda", "North", "Lake", 11.5, 21.5, 20, 2),
    (6, day(2), "Arda", "North", "Lake", 11.5, 21.5, 20, 2),
    (7, day(2), "Arda", None, "North", 11.0, 21.0, 7, 0),
    (8, day(2), "Borea", None, None, None, None, 60, 0),
    (9, day(2), "Borea", None, None, 30.0, 40.0, -4, 1),
    (10, day(2), "Borea", None, None, 30.0, 40.0, 8, None),
    (11, day(2), None, "North", None, 1.0, 1.0, 3, 0),
    (12, day(3), "Arda", None, None, 10.75, 20.25, 0, 0),
    (13, day(3), "Borea", "", None, NAN, 40.0, 2, 1),
    (14, None, "Arda", None, None, 10.5, 20.25, 1, 1),
    (15, day(3), "L'Isle", None, None, -5.5, -60.0, 1000, 500),
    (16, day(3), "Borea", None, None, None, None, 7, 0),
    (17, day(3), "Borea", None, None, 30.0, 40.0, 4, -1),
]
DAYS = DayRange(day(2), day(3))


@pytest.fixture(scope="module")
def daily(spark):
    rows = [dict(zip(SCHEMAS["reports"], row, strict=False)) for row in REPORTS]
    return clean(make_dataframe(spark, rows), DayRange(day(2)))


def test_clean_drops_out_of_range_worldwide_negative_and_incomplete_reports(daily):
    assert sorted(row.id for row in daily.collect()) == [
        3,
        4,
        5,
        6,
        7,
        8,
        12,
        13,
        15,
        16,
    ]


def test_regional_summary_keeps_distinct_locations_with_same_label(daily):
    assert_rows(
        regional_summary(daily),
        [
            (day(2), "Arda", 10.5, 20.25, 10, 100),
            (day(2), "Arda, North", 11.0, 21.0, 6, 60),
            (day(2), "Arda, North", 11.0, 21.0, 0, 7),
            (day(2), "Arda, North, Lake", 11.5, 21.5, 4, 40),
            (day(2), "Borea", 0.0, 0.0, 0, 60),
            (day(3), "Arda", 10.75, 20.25, 0, 0),
            (day(3), "Borea", 0.0, 0.0, 0, 7),
            (day(3), "Borea, ", 0.0, 40.0, 1, 2),
            (day(3), "L'Isle", -5.5, -60.0, 500, 1000),
        ],
    )


def test_country_summary_sums_all_administrative_levels(daily):
    assert_rows(
        country_summary(daily),
        [
            (day(2), "Arda", 20, 207),
            (day(2), "Borea", 0, 60),
            (day(3), "Arda", 0, 0),
            (day(3), "Borea", 1, 9),
            (day(3), "L'Isle", 500, 1000),
        ],
    )
