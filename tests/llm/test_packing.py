import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caseatlas.llm.packing import assemble_sequences, chunk_documents, pack
from caseatlas.llm.packing_plan import plan_sequences
from caseatlas.llm.tokenizing import Vocabulary, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)


def n_sequences(runs) -> int:
    return sum(run.count for run in runs)


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**10)),
    st.sampled_from([0.1, 0.25, 1 / 3]),
    st.integers(1, 20),
)
@settings(deadline=None)
def test_plan_places_each_chunk_once_within_capacity(histogram, large_share, n_groups):
    placed_counts = Counter()
    for run in plan_sequences(histogram, 60, large_share, n_groups):
        assert (
            0
            <= run.room
            == 60 - sum(length * count for length, count in run.content)
            < 60
        )
        for length, count in run.content:
            placed_counts[length] += count * run.count
    assert placed_counts == histogram


def test_configuration_packing_is_optimal_on_best_fit_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        n_sequences(plan_sequences(histogram, 100, large_share=0.2, n_groups=5)) == 900
    )
    assert (
        n_sequences(plan_sequences(histogram, 100, large_share=1, n_groups=5)) == 1100
    )


def test_typical_lengths_pack_close_to_lower_bound():
    lengths = np.random.default_rng(1).lognormal(6.2, 1, 200_000).astype(int) % 2048 + 1
    runs = plan_sequences(
        Counter(lengths.tolist()), 2048, large_share=1 / 3, n_groups=256
    )
    assert n_sequences(runs) <= 1.002 * lengths.sum() / 2048


def test_documents_can_be_reconstructed_from_packed_sequences(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    path = tokenizer_path("byte_bpe_50k.json")
    texts = [random_text(rng, rng.randint(1, 50)) for _ in range(300)] + [
        "the same"
    ] * 150
    texts += [
        " a" * 63,
        " a" * 64,
        " a" * 127,
        random_text(rng, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "length", "piece")
    chunks_df = chunk_documents(
        docs, Vocabulary.load(spark, path, end_id=0), 64, with_ids=True
    )
    packed_df = pack(
        with_conflicting_columns(chunks_df, "_rank", "offset", "times"), 64, n_groups=16
    ).cache()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64

    reconstructed = [[] for _ in texts]
    for row in packed_df.orderBy("doc_id", "piece").collect():
        token_ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert row.start == len(reconstructed[row.doc_id])
        assert row.piece == 0 or row.length == 64
        assert row.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4"))
        reconstructed[row.doc_id] += token_ids
    tokenizer = Tokenizer.from_file(path)
    assert reconstructed == [
        tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts
    ]
    assert sum(map(len, sequences.values())) == sum(map(len, reconstructed))


def test_packs_duplicates_and_null_ids_and_rejects_oversized_chunks(spark):
    rows = [(1, 0, 4), (1, 0, 4), (None, 0, 4), (None, 0, 4)]
    chunks_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    placements = pack(chunks_df, 8).select("sequence_id", "offset").collect()
    assert sorted(map(tuple, placements)) == [(0, 0), (0, 4), (1, 0), (1, 4)]
    with pytest.raises(ValueError, match="4 pieces"):
        pack(chunks_df, 3)
