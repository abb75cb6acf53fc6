import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseatlas.llm.metric_join import find_links
from caseatlas.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from caseatlas.llm.shingles import ShingleSimilarity
from caseatlas.llm.voronoi import SetSpace
from caseatlas.session import ScratchSpace
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    reference_components,
    random_text,
    with_conflicting_columns,
    split_words,
)


def shingles(text: str | None, width: int) -> set:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def expected_components(sets: list[set], threshold_pct: int) -> list[int]:
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    )
    return list(reference_components(range(len(sets)), edges).values())


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def make_edge_case_texts() -> list[str | None]:
    """Generate a cluster straddling the threshold, a long chain with gaps, pairs, and shared passages."""
    rng = random.Random(1)
    original = random_text(rng, 120)
    passage = random_text(rng, 90)
    chain_words = random_text(rng, 900).split()
    texts = [apply_random_edits(rng, original, rng.randrange(5)) for _ in range(110)]
    texts += [
        " ".join(chain_words[i : i + 80]) for i in range(0, 800, 4) if i % 200 > 10
    ]
    texts += [f"{passage} {random_text(rng, rng.randrange(30))}" for _ in range(40)]
    for size in (1, 2, 3, 4, 6, 10, 21, 30, 60, 200, 20_000):
        text = random_text(rng, size)
        texts += [text, text.upper(), f"{text} more", apply_random_edits(rng, text, 1)]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


short_texts = st.none() | st.text("aAb\u00c9\u00e9 \n\v\x00", max_size=25)


@given(st.lists(short_texts, min_size=1), st.integers(1, 5))
@settings(deadline=None)
def test_hashing_preserves_shingle_intersection_sizes(texts, width):
    hashed_sets = [
        set(hashes)
        for hashes in ShingleSimilarity(width).sets(pa.array(texts, pa.string()))
    ]
    raw_sets = [shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed_sets, raw_sets)
    )
    assert actual == expected


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=60),
    st.integers(40, 100),
)
@settings(deadline=None)
def test_recursive_partitioning_preserves_connected_components(sets, threshold_pct):
    arrays = [np.array(sorted(values), np.uint64) for values in sets]
    space = SetSpace(
        arrays, np.arange(len(sets)), ShingleSimilarity(percent=threshold_pct)
    )
    space.connect()
    assert space.labels.tolist() == expected_components(sets, threshold_pct)


@pytest.mark.parametrize(
    ("similarity", "capacity"),
    [(ShingleSimilarity(), 1_000_000), (ShingleSimilarity(3, 90), 2500)],
    ids=["regions that fit a task", "regions that Spark divides and tiles"],
)
def test_groups_match_brute_force(spark, monkeypatch, similarity, capacity):
    monkeypatch.setattr("caseatlas.llm.islands._SHINGLES_AT_ONCE", 5000)
    texts = make_edge_case_texts()
    sets = [shingles(text, similarity.words) for text in texts]
    exact_match_ids = [
        sets.index(values) if values else doc_id for doc_id, values in enumerate(sets)
    ]
    expected = zip(
        range(len(sets)),
        map(len, sets),
        expected_components(sets, similarity.percent),
        exact_match_ids,
    )
    assert_rows(
        group_near_duplicates(documents(spark, texts), similarity, capacity), expected
    )


def test_metric_join_alone_finds_components_without_emitting_all_pairs(spark):
    rng = random.Random(2)
    similarity = ShingleSimilarity()
    originals = [random_text(rng, 80) for _ in range(6)]
    texts = [apply_random_edits(rng, text, rng.randrange(3)) for text in originals * 60]
    rows = [
        (0, doc_id, hashes.tobytes(), len(hashes), 1.0)
        for doc_id, hashes in enumerate(similarity.sets(pa.array(texts)))
    ]
    schema = (
        "region long, doc_id long, shingles binary, n_shingles long, commonness double"
    )
    with ScratchSpace(spark) as scratch:
        edges = find_links(
            spark.createDataFrame(rows, schema), similarity, scratch, 9000
        ).collect()
    actual = list(reference_components(range(len(texts)), edges).values())
    assert actual == expected_components([shingles(text, 5) for text in texts], 80)
    assert len(edges) < 5 * len(texts)


def test_deduplication_keeps_lowest_id_empty_texts_and_null_ids(spark):
    texts = ["a b c", "a b c", "A  B\nC", "A  B\nC", "a b c", "", None]
    docs = documents(spark, texts, ids=[-4, -4, 2, 2, None, 5, 6])
    docs = with_conflicting_columns(docs, "_surplus", "region")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id"), [(-4,), (-4,), (None,), (5,), (6,)])
