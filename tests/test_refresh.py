"""Integration tests for the load stages with file-based and database serving tables."""

import pytest
from hypothesis import strategies as st
from caseatlas.operators.conform import conform
from caseatlas.plans import maintenance
from caseatlas.schema import COUNTRY, REGIONAL
from tests.compare import assert_rows, sorted_rows
from tests.samples import MAX_INT, NAN, day, make_dataframe, regional_row, report


def snapshot(spark, cases_by_day: dict[int, int]):
    return make_dataframe(
        spark, [report(d, count) for d, count in cases_by_day.items()]
    )


def expected_in_all_tables(cases_by_day: dict[int, int]) -> list[dict]:
    return [{day(d): count for d, count in cases_by_day.items()}] * 3


def reports_strategy(days):
    return st.lists(
        st.builds(
            report,
            st.sampled_from(days),
            st.none() | st.integers(-2, 50),
            st.sampled_from(["Arda", "Borea", "Worldwide", None]),
            st.sampled_from([None, "", "North"]),
            latitude=st.sampled_from([None, NAN, 1.5]),
        ),
        max_size=12,
    )


def test_conform_accepts_boundary_values_and_rejects_invalid_values(spark):
    input_df = spark.createDataFrame(
        [
            (day(1), "\U0001d538" * 128, 9999.1234565, -0.0000004, MAX_INT, MAX_INT),
            (None, "x" * 129, 1e4, 0.0, MAX_INT + 1, 1),
            (day(1), None, 0.0, 0.0, 0, 2),
            (day(1), "x" * 128 + " ", 1e4, 0.0, MAX_INT + 1, 3),
            (day(1), "x", 0.0, -1e4, MAX_INT + 1, 4),
            (day(1), "x", NAN, 0.0, 0, 5),
            (day(1), "x", 0.0, 0.0, MAX_INT + 1, 6),
            (day(1), "x", 0.0, 0.0, None, 7),
        ],
        REGIONAL.columns,
    )
    valid_df, rejected_df = conform(input_df, REGIONAL)
    assert valid_df.schema.simpleString() == REGIONAL.struct.simpleString()
    assert valid_df.collect() == [
        (day(1), "\U0001d538" * 128, 9999.123457, 0.0, MAX_INT, MAX_INT)
    ]
    assert [row.reason for row in rejected_df.orderBy("confirmed").collect()] == [
        "no_date",
        "no_name",
        "name_too_long",
        "bad_coordinate",
        "bad_coordinate",
        "sum_too_large",
        "no_sum",
    ]


def test_merge_country_totals_is_idempotent(spark):
    target_df = make_dataframe(
        spark,
        [regional_row(1, 1, country="Arda"), regional_row(2, 2, country="Arda")],
        COUNTRY.name,
    )
    updates_df = spark.createDataFrame(
        [(day(2), "Arda", 0, 5), (day(3), "Arda", 0, 6)], COUNTRY.struct
    )
    merged_df = maintenance.merge_country_totals(target_df, updates_df)
    remerged_df = maintenance.merge_country_totals(merged_df, updates_df)
    assert sorted_rows(remerged_df.drop("action")) == sorted_rows(
        merged_df.drop("action")
    )
    assert_rows(
        remerged_df.select("action"), [("kept",), ("unchanged",), ("unchanged",)]
    )


def test_deduplicate_regional_is_idempotent(spark):
    regional_df = make_dataframe(
        spark,
        [regional_row(1, 1), regional_row(1, 1), regional_row(1, 2)],
        REGIONAL.name,
    )
    deduped_df = maintenance.deduplicate_regional(regional_df)
    assert_rows(deduped_df.select("id", "removed"), [(1, 1), (3, 0)])
    assert_rows(
        maintenance.deduplicate_regional(deduped_df).select("id", "removed"),
        [(1, 0), (3, 0)],
    )
