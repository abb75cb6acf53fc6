import random

import pytest

from caseatlas.llm.mixing import plan_mix
from caseatlas.llm.recipe import plan_training_mix
from tests.compare import assert_rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)

# Source weights, sorted by source name in code point order with the null source last.
SOURCES = {"": 3, "B": 1, "a": 2, "Ａ": 3, "\U0001f600": 1, None: 2}


def expected_targets(sizes: dict) -> dict:
    targets, budget, uncapped = {}, 1.5 * sum(sizes.values()), set(sizes)
    while True:
        scale = budget / sum(SOURCES[source] for source in uncapped)
        capped = {
            source for source in uncapped if scale * SOURCES[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {source: scale * SOURCES[source] for source in uncapped}
        targets |= {source: 2 * sizes[source] for source in capped}
        budget, uncapped = budget - 2 * sum(map(sizes.get, capped)), uncapped - capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = ["word " * rng.randint(1, 40) for _ in range(1500)] + EDGE_CASE_TEXTS
    sources = rng.choices(list(SOURCES), [1, 9, 4, 5, 2, 4], k=len(texts))
    return with_conflicting_columns(
        documents(spark, texts, source=sources), "size", "_times", "epoch"
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_training_mix(docs)


def test_sampled_size_per_source_is_close_to_redistributed_target(docs, mix):
    sizes = dict.fromkeys(SOURCES, 0)
    for row in docs.collect():
        sizes[row.source] += len(split_words(row.text))
    rows = mix.taken().collect()
    assert len(rows) == docs.count()
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    assert 0 <= 1.5 * sum(sizes.values()) + 0.5 - sum(row.taken for row in rows) <= 41
    for source, target in expected_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=40)


def test_every_schedule_prefix_matches_target_proportions(mix):
    targets = dict(mix.documents.select("source", "target").distinct().collect())
    totals = dict.fromkeys(SOURCES, 0)
    seen_ids = set()
    for row in mix.schedule.orderBy("start").collect():
        assert row.start == sum(totals.values())
        assert (row.doc_id in seen_ids) == (row.epoch == 1)
        totals[row.source] += row.size
        seen_ids.add(row.doc_id)
        assert all(
            abs(totals[name] - min(row.finish, 1) * targets[name]) <= 41
            for name in SOURCES
        )


def test_schedule_is_independent_of_partitioning(docs, mix, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sorted_rows(plan_training_mix(docs.repartition(5)).schedule) == sorted_rows(
        mix.schedule
    )


def test_apply_repeats_rows_as_scheduled(docs, mix):
    mixed_df = mix.apply(docs.union(docs.filter("doc_id < 99")))
    assert mixed_df.columns == docs.columns
    assert_rows(mixed_df.select("doc_id"), sorted_rows(mix.schedule.select("doc_id")))


def test_counts_duplicates_once_and_ignores_null_ids(spark):
    docs = documents(
        spark, ["a b", "a b", "c", "d " * 300_000], [1, 1, None, 2], source=["s"] * 4
    )
    sizes_df = plan_training_mix(docs).taken().select("doc_id", "size", "source_size")
    assert_rows(sizes_df, [(1, 2, 300_002), (2, 300_000, 300_002)])


def test_excludes_unweighted_sources_and_allows_budget_above_available_data(spark):
    rows = [(1, "a", 5), (2, "b", 5), (3, "c", 5)]
    sizes_df = spark.createDataFrame(rows, ["doc_id", "source", "size"])
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 0), ("absent", 9)], ["source", "weight"]
    )
    sampled_df = plan_mix(sizes_df, weights_df, budget=10, max_epochs=3).taken()
    expected = [(1, 15.0, 15), (2, 0.0, 0), (3, 0.0, 0)]
    assert_rows(sampled_df.select("doc_id", "target", "taken"), expected)
