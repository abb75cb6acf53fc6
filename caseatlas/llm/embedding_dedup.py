"""Group near-duplicate embeddings using one nearest-neighbour search graph per shard.

Vectors are hash-partitioned into shards by id, which also spreads out large duplicate clusters.
One task builds each shard's graph (see ``vector_shard``). One task per shard pair then queries each
graph with the other shard's vectors, verifies the candidates, and increases the beam width until
its recall audit passes.

Every vector queries every shard, so the cost grows with vectors times shards. Make shards as large
as task memory allows.
"""

import pickle
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from caseatlas.llm.arrays import union_components
from caseatlas.llm.frames import broadcast_if_small, salt_bucket
from caseatlas.llm.tasks import configure_session
from caseatlas.llm.vector_shard import VectorShard
from caseatlas.operators.components import find_components
from caseatlas.session import ScratchSpace, materialize, shuffle_partitions

_SHARD_OFFSETS_PER_BATCH = 4
_LINK_RESULT_SCHEMA = "vec_id long, n_links long, n_exact long, connected long"


@dataclass(frozen=True)
class VectorSearchConfig:
    """Settings for linking vectors with similarity >= ``min_cosine`` at a target ``recall``.

    Vectors whose id is divisible by ``audit_every`` are also compared with all others to audit
    recall. A shard holds at most about ``shard_numbers`` values (vectors times dimensions), and
    there are at least ``min_shards`` shards.
    """

    min_cosine: float = 0.9
    recall: float = 0.99
    audit_every: int = 50
    first_beam: int = 16
    shard_numbers: int = 1 << 22
    min_shards: int = 4

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 <= self.recall <= 1):
            raise ValueError(
                "min_cosine must lie between 0 and 1, and recall from 0 to 1"
            )


def group_similar_vectors(
    embeddings: DataFrame, config: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and ``n_links_exact`` for each ``vec_id``.

    ``component_id`` is the lowest id in the connected component, and only that vector is ``kept``.
    Every link meets ``min_cosine``. ``n_links_exact`` is the brute-force link count for audited
    vectors and null for the rest.

    An ``embedding`` that is null, empty or all zeros, or has a null or non-finite element, has no
    links. Vectors of different dimensions never link, and identical vectors link like any others.
    Duplicate rows are deduplicated and rows with a null id are dropped. Other columns are ignored,
    and empty input gives empty output.
    """
    spark = embeddings.sparkSession
    configure_session(spark)
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    with ScratchSpace(spark) as scratch:
        shards = scratch.materialize(
            _build_shards(_assign_shards(vectors, config, scratch), config)
        )
        links = _query_shard_pairs(shards, config, scratch)
        components = find_components(links.select("vec_id", "connected"))
        counts = links.groupBy("vec_id").agg(
            F.sum("n_links").alias("n_links"), F.sum("n_exact").alias("n_exact")
        )
        with_counts = (
            vectors.select("vec_id")
            .distinct()
            .join(materialize(counts), "vec_id", "left")
        )
    is_audited = F.col("vec_id") % config.audit_every == 0
    return components.label(with_counts.fillna(0), "vec_id", "component_id").select(
        "vec_id",
        "n_links",
        "component_id",
        (F.col("vec_id") == F.col("component_id")).alias("kept"),
        F.when(is_audited, F.col("n_exact")).alias("n_links_exact"),
    )


def _assign_shards(
    vectors: DataFrame, config: VectorSearchConfig, scratch: ScratchSpace
) -> DataFrame:
    """Drop invalid vectors and add ``length`` and ``shard``, sharding each length separately."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid = vectors.filter(is_finite & F.exists("embedding", lambda x: x != 0))
    valid = valid.withColumn("length", F.size("embedding"))
    n_shards = F.greatest(
        F.ceil(F.sum("length") / config.shard_numbers), F.lit(config.min_shards)
    )
    shard_counts = valid.groupBy("length").agg(n_shards.cast("int").alias("n_shards"))
    joined = valid.join(broadcast_if_small(scratch.materialize(shard_counts)), "length")
    return joined.withColumn("shard", salt_bucket("vec_id", F.col("n_shards")))


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so AQE cannot coalesce small, CPU-heavy partitions."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _build_shards(vectors: DataFrame, config: VectorSearchConfig) -> DataFrame:
    def build_shard(table: pa.Table) -> pa.Table:
        ids, first_idx = np.unique(table["vec_id"].to_numpy(), return_index=True)
        values = table["embedding"].combine_chunks().flatten().to_numpy()
        shard = VectorShard.build(
            ids, values.reshape(len(table), -1)[first_idx], config.min_cosine
        )
        # A link is missed only if the searches from both of its endpoints miss it.
        beam_width = shard.beam_that_finds(
            1 - (1 - config.recall) ** 0.5, config.first_beam
        )
        payload = pickle.dumps(replace(shard))
        keys = table.select(["length", "shard"])[:1]
        return keys.append_column("beam", [[beam_width]]).append_column(
            "content", [[payload]]
        )

    schema = "length int, shard int, beam long, content binary"
    return _repartition_and_group(vectors, "length", "shard").applyInArrow(
        build_shard, schema
    )


def _query_shard_pairs(
    shards: DataFrame, config: VectorSearchConfig, scratch: ScratchSpace
) -> DataFrame:
    """Search every pair of shards with the same vector length, including self-pairs.

    Pairs are batched by the offset between their shard ids, so each shuffle holds only a few copies
    of each shard regardless of the shard count.
    """

    def query_pair(table: pa.Table) -> pa.Table:
        pair = [
            pickle.loads(payload)
            for payload in table.sort_by("shard")["content"].to_pylist()
        ]
        return _link_shards(pair, max(table["beam"].to_pylist()), config)

    shard_ids = shards.groupBy("length").agg(F.collect_list("shard").alias("partner"))
    with_partners = shards.join(
        broadcast_if_small(shard_ids, F.size("partner")), "length"
    )
    pair_keys = {
        "lower": F.least("shard", "partner"),
        "upper": F.greatest("shard", "partner"),
    }
    output_path = str(scratch.folder / "found")
    for start in range(
        0, (shards.agg(F.max("shard")).first()[0] or 0) + 1, _SHARD_OFFSETS_PER_BATCH
    ):
        offsets = range(start, start + _SHARD_OFFSETS_PER_BATCH)
        targets = F.array(
            *(F.col("shard") + sign * offset for offset in offsets for sign in (-1, 1))
        )
        batch = with_partners.withColumn(
            "partner", F.explode(F.array_intersect(targets, "partner"))
        )
        pairs = _repartition_and_group(
            batch.withColumns(pair_keys), "length", *pair_keys
        )
        pairs.applyInArrow(query_pair, _LINK_RESULT_SCHEMA).write.parquet(
            output_path, mode="append"
        )
    return shards.sparkSession.read.schema(_LINK_RESULT_SCHEMA).parquet(output_path)


def _link_shards(
    shards: list[VectorShard], beam_width: int, config: VectorSearchConfig
) -> pa.Table:
    """Find links between two shards, or within one. For each linked vector, return its link count,
    its exact count from the audit, and a ``connected`` vector in the same component."""
    left, right = shards[0], shards[-1]
    ids = np.concatenate([shard.ids for shard in shards])
    is_audited = ids % config.audit_every == 0
    n_exact = np.zeros(len(ids), np.int64)
    n_exact[is_audited] = np.concatenate(
        [
            target.count_exactly(source.units[source.ids % config.audit_every == 0])
            - (left is right)
            for source, target in zip(shards, reversed(shards), strict=True)
        ]
    )
    while True:
        n_links, pairs = (
            _search_within_shard(left, beam_width)
            if left is right
            else _search_across_shards(*shards, beam_width)
        )
        # Weight audited vectors equally so that a large cluster's links cannot mask missed pairs.
        recalls = n_links[n_exact > 0] / n_exact[n_exact > 0]
        if recalls.sum() >= config.recall * len(recalls) or beam_width >= len(ids):
            break
        beam_width *= 2

    sizes = np.concatenate([shard.sizes for shard in shards])
    labels = (np.cumsum(sizes) - sizes).repeat(sizes)
    union_components(
        labels,
        left.bounds[pairs[:, 0]],
        right.bounds[pairs[:, 1]] + len(ids) - len(right.ids),
    )
    result = pa.table(
        {
            "vec_id": ids,
            "n_links": n_links,
            "n_exact": n_exact,
            "connected": ids[labels],
        }
    )
    return result.filter((n_links > 0) | (n_exact > 0))


def _search_across_shards(
    left: VectorShard, right: VectorShard, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    candidates = np.vstack(
        [
            left.nearby_bundles(right, beam_width),
            right.nearby_bundles(left, beam_width)[:, ::-1],
        ]
    )
    left_counts, right_counts, linked_pairs = left.verify(right, candidates)
    return np.concatenate([left_counts, right_counts]), linked_pairs


def _search_within_shard(
    shard: VectorShard, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs = shard.nearby_bundles(shard, beam_width)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    non_singletons = np.flatnonzero(shard.sizes > 1)
    candidates = np.vstack(
        [pairs, pairs[:, ::-1], np.column_stack([non_singletons, non_singletons])]
    )
    n_links, _, linked_pairs = shard.verify(shard, candidates)
    # Subtract the self-match each vector gets when its bundle is compared with itself.
    return n_links - (shard.sizes > 1).repeat(shard.sizes), linked_pairs
