import random
from collections import Counter
from itertools import combinations_with_replacement

import pytest

from caseatlas.operators import range_ranking
from caseatlas.operators.range_ranking import top_k_per_range
from tests.compare import assert_rows
from tests.samples import day, make_dataframe, regional_row


def assert_matches_brute_force(spark, rows, k):
    ranges = list(combinations_with_replacement([day(d) for d in range(12)], 2))
    expected = []
    for first_day, last_day in ranges:
        totals = Counter()
        for row in rows:
            if first_day <= row["updated"] <= last_day:
                totals[row["region"]] += row["confirmed"]
        top_k = sorted(totals.items(), key=lambda item: (-item[1], item[0]))[:k]
        expected += [
            (first_day, last_day, *item, rank) for rank, item in enumerate(top_k, 1)
        ]
    ranges_df = spark.createDataFrame(ranges, "first_day date, last_day date")
    regional_df = make_dataframe(spark, rows, "regional_based")
    assert_rows(
        top_k_per_range(regional_df, ranges_df, "region", "confirmed", k), expected
    )


def test_region_can_rank_first_in_range_without_ranking_first_on_any_day(spark):
    steady = [regional_row(d, 9, "steady") for d in range(1, 11)]
    spikes = [regional_row(d, 10, f"spike {d}") for d in range(1, 11)]
    assert_matches_brute_force(spark, steady + spikes, k=1)


@pytest.mark.parametrize(
    "figures",
    [range(100), [0, 0, 0, 1], range(-9, 3)],
    ids=["spread", "tied", "mostly negative"],
)
def test_matches_brute_force_on_sparse_random_data(spark, figures):
    rng = random.Random(3)
    rows = [
        regional_row(
            rng.randint(1, 10), rng.choice(figures), f"region {rng.randrange(30)}"
        )
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, rows, k=3)


@pytest.mark.parametrize(("figures", "most"), [([0], 3), ([7], 3), ([7, 8], 100)])
def test_ties_are_pruned_and_candidates_are_unique_per_range(
    spark, monkeypatch, figures, most
):
    original_contenders = range_ranking._contenders
    candidates = []

    def record_candidates(*args):
        pairs_df = original_contenders(*args)
        candidates.extend(pairs_df.select("first_day", "last_day", "region").collect())
        return pairs_df

    monkeypatch.setattr(range_ranking, "_contenders", record_candidates)
    rng = random.Random(1)
    rows = [
        regional_row(d, rng.choice(figures), str(i))
        for d in range(1, 11)
        for i in range(100)
    ]
    assert_matches_brute_force(spark, rows, k=3)
    assert len(candidates) == len(set(candidates))
    assert max(Counter(row[:2] for row in candidates).values()) <= most
