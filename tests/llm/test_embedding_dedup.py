import math

import numpy as np
import pyarrow as pa

from caseatlas.llm.embedding_dedup import (
    VectorSearchConfig,
    _link_shards,
    group_similar_vectors,
)
from caseatlas.llm.vector_shard import VectorShard
from tests.compare import assert_rows
from tests.llm.corpus import reference_components, with_conflicting_columns


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_test_vectors() -> np.ndarray:
    """Generate random vectors, near-threshold pairs and cluster, a tight cluster and duplicates."""
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(2500, 48))

    def add_noise(centres: np.ndarray, noise: float) -> np.ndarray:
        return centres + noise * rng.normal(size=centres.shape)

    clusters = [
        add_noise(base_vectors[[-i] * 250], noise)
        for i, noise in ((1, 0.33), (2, 0.03), (3, 0))
    ]
    return rng.permutation(
        np.vstack([base_vectors, add_noise(base_vectors[:600], 0.45), *clusters])
    )


def expected_links(vectors: np.ndarray) -> np.ndarray:
    return (units(vectors) @ units(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def table(spark, ids, vectors):
    embeddings = pa.array(vectors, pa.list_(pa.float64()))
    columns = {"vec_id": pa.array(ids, pa.int64()), "embedding": embeddings}
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def test_graph_layers_shrink_and_wider_beam_improves_recall():
    vectors = units(np.random.default_rng(2).normal(size=(3200, 32)))
    graph = VectorShard.build(np.arange(3000), vectors[:3000], 0.9).graph
    layer_sizes = [len(layer) for layer in graph.layers]
    assert layer_sizes[0] == 3000 > 8 * layer_sizes[1] > 0
    nearest = (vectors[3000:] @ graph.vectors.T).argmax(axis=1)
    results = (graph.search(vectors[3000:], beam)[0][:, 0] for beam in (2, 64))
    narrow_recall, wide_recall = ((nodes == nearest).mean() for nodes in results)
    assert narrow_recall < 0.9 and wide_recall > 0.97


def test_links_meet_target_recall_without_false_positives(spark):
    vectors = make_test_vectors()
    links = expected_links(vectors)
    df = table(spark, range(len(vectors)), list(vectors))
    result = group_similar_vectors(
        df, VectorSearchConfig(shard_numbers=vectors.size // 6)
    )
    result = result.orderBy("vec_id").toPandas()
    expected = links.sum(axis=1)
    assert (result.n_links <= expected).all()
    assert (result.n_links[expected > 0] / expected[expected > 0]).mean() >= 0.98
    assert result.n_links_exact[::50].tolist() == expected[::50].tolist()
    expected_components = np.array(
        list(reference_components(range(len(vectors)), zip(*links.nonzero())).values())
    )
    assert (expected_components[result.component_id] == expected_components).all()
    assert (result.component_id == expected_components).mean() >= 0.995
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_failed_recall_audit_increases_beam_width():
    vectors = make_test_vectors()
    ids = np.arange(len(vectors))
    shards = [
        VectorShard.build(ids[offset::2], vectors[offset::2], 0.9) for offset in (0, 1)
    ]
    unaudited = _link_shards(shards, 1, VectorSearchConfig(recall=0, audit_every=1))
    audited = _link_shards(shards, 1, VectorSearchConfig(recall=1, audit_every=1))
    expected_total = 2 * expected_links(vectors)[::2, 1::2].sum()
    assert (
        sum(unaudited["n_links"].to_pylist())
        < sum(audited["n_links"].to_pylist())
        == expected_total
    )


def test_shard_of_identical_vectors_has_one_node():
    shard = VectorShard.build(np.arange(20_000), np.ones((20_000, 8), np.float32), 0.9)
    result = _link_shards([shard], 16, VectorSearchConfig())
    assert len(shard.graph) == len(result["connected"].unique()) == 1
    assert result["n_links"].to_pylist() == [19_999] * 20_000


def test_invalid_vectors_have_no_links_and_similarity_is_scale_invariant(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    similar = [[1.0, 2.0], [1e300, 2e300], [1e-320, 2e-320]]
    unrelated = [[-1.0, -2.0], [1.0, 2.0, 0.0], [3.0]]
    ids = [*range(18), 12, None]
    df = table(spark, ids, invalid + similar + unrelated + similar[:2])
    result = group_similar_vectors(
        with_conflicting_columns(df, "shard", "length", "kept")
    )
    expected = [(i, 2, 12) if 12 <= i <= 14 else (i, 0, i) for i in range(18)]
    assert_rows(result.select("vec_id", "n_links", "component_id"), expected)


def test_threshold_uses_double_precision_and_grouping_is_transitive(spark):
    step = math.acos(0.9)
    angles = [0, step - 1e-10, 2 * step - 2e-10, 3 * step]
    result = group_similar_vectors(
        table(spark, range(4), [[math.cos(a), math.sin(a)] for a in angles])
    )
    expected = [(0, 1, 0), (1, 2, 0), (2, 1, 0), (3, 0, 3)]
    assert_rows(result.select("vec_id", "n_links", "component_id"), expected)
