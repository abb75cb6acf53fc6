import random
from collections import defaultdict

import numpy as np
import pytest

from caseatlas.llm import frames
from caseatlas.llm.cuckoo import CuckooFilter, FilterFullError
from caseatlas.llm.line_dedup import LineIndex, drop_repeated_lines
from tests.compare import assert_rows, sorted_rows
from tests.llm.corpus import (
    ASCII_SPACE,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def line_dedup_key(line: str) -> str:
    return ascii_lower(line.strip(ASCII_SPACE))


def retained_doc_ids_by_line(texts: dict) -> dict:
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            doc_ids_by_line[line_dedup_key(line)].add(doc_id)
    return {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }


def brute_force_dedup(texts: dict) -> list[tuple]:
    retained_ids = retained_doc_ids_by_line(texts)
    rows = []
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if retained_ids.get(line_dedup_key(line), doc_id) == doc_id
        ]
        rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return rows


def texts_sharing_lines(count: int) -> list[str]:
    rng = random.Random(1)
    lines = [random_text(rng, 6) for _ in range(2 * count)] + [
        "é" * 19,
        "é" * 20,
        "",
    ] * 4
    formatters = (str, str.upper, "\t{} \r".format, " {}".format)
    return [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(lines, k=7))
        for _ in range(count)
    ]


def test_cuckoo_filter_has_no_false_negatives_after_inserts_and_deletes():
    members, non_members = np.random.default_rng(1).integers(
        2**64, size=(2, 30_000), dtype=np.uint64
    )
    cuckoo = CuckooFilter.holding(members[:10_000])
    cuckoo.insert(members[10_000:])
    cuckoo = CuckooFilter.from_bytes(cuckoo.to_bytes())
    assert cuckoo.contains(members).all()
    assert cuckoo.contains(non_members).mean() < 0.001
    cuckoo.delete(members[::2])
    assert len(cuckoo) == 15_000
    assert cuckoo.contains(members[1::2]).all()
    assert cuckoo.contains(members[::2]).mean() < 0.001
    with pytest.raises(FilterFullError):
        cuckoo.insert(non_members)


def test_keys_with_same_fingerprint_and_bucket_are_deleted_individually():
    colliding_keys = np.array([1 << 20, 1 << 21], np.uint64)
    cuckoo = CuckooFilter.holding(colliding_keys)
    cuckoo.delete(colliding_keys[:1])
    assert cuckoo.contains(colliding_keys[1:]).all()
    cuckoo.delete(colliding_keys[1:])
    with pytest.raises(KeyError):
        cuckoo.delete(colliding_keys[1:])


@pytest.mark.parametrize("broadcast_numbers", [frames.BROADCAST_NUMBERS, 0])
def test_line_dedup_matches_brute_force(spark, monkeypatch, broadcast_numbers):
    monkeypatch.setattr(frames, "BROADCAST_NUMBERS", broadcast_numbers)
    footer = "A footer that is in many documents"
    texts = [f"{footer}\n" * 50_000, footer, *texts_sharing_lines(80)]
    texts += [*EDGE_CASE_TEXTS, f"{footer}\n" * 2]
    cleaned = drop_repeated_lines(documents(spark, texts))
    assert_rows(
        cleaned.select(RESULT_COLUMNS), brute_force_dedup(dict(enumerate(texts)))
    )


def test_index_matches_remaining_documents_after_inserts_and_deletes(spark, tmp_path):
    texts = dict(enumerate(texts_sharing_lines(90)))
    docs = documents(spark, list(texts.values()))
    initial_index = LineIndex.empty(spark, shards=3).insert(docs.filter("doc_id < 50"))
    initial_index.insert(docs.filter("doc_id >= 30")).save(str(tmp_path / "index"))
    full_index = LineIndex.open(spark, str(tmp_path / "index"))
    assert_rows(full_index.clean(docs).select(RESULT_COLUMNS), brute_force_dedup(texts))

    pruned_index = full_index.delete(spark.range(50, 200).toDF("doc_id"))
    remaining = {doc_id: texts[doc_id] for doc_id in range(50)}
    assert sorted_rows(pruned_index.counts) == sorted_rows(initial_index.counts)
    n_filter_entries = sum(
        len(CuckooFilter.from_bytes(row.content))
        for row in pruned_index.filters.collect()
    )
    assert (
        n_filter_entries
        == len(retained_doc_ids_by_line(remaining))
        < len(retained_doc_ids_by_line(texts))
    )
    assert_rows(
        pruned_index.clean(docs.filter("doc_id < 50")).select(RESULT_COLUMNS),
        brute_force_dedup(remaining),
    )


def test_counts_duplicate_rows_once_and_preserves_null_ids_and_extra_columns(spark):
    in_two_docs = "only two documents hold this"
    in_three_docs = "three documents hold this line"
    docs = documents(
        spark, [in_two_docs] * 3 + [in_three_docs] * 5, ids=[1, 1, 2, 3, 3, 4, 5, None]
    )
    cleaned = drop_repeated_lines(
        with_conflicting_columns(docs, "_lines", "_dropped", "n_lines", "high")
    )
    expected = [(1, 0), (1, 0), (2, 0), (3, 1), (3, 1), (4, 1), (5, 0), (None, 0)]
    assert_rows(
        cleaned.select("doc_id", "n_dropped", "n_lines", "_lines", "_dropped", "high"),
        [(*row, 1, "_lines", "_dropped", "high") for row in expected],
    )
