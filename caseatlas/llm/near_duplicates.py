"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseatlas.llm.frames import (
    left_join_null_safe,
    broadcast_if_small,
    salted_lookup_join,
    unique_column_name,
)
from caseatlas.llm.islands import count_singleton_shingles, find_candidate_components
from caseatlas.llm.metric_join import MAX_REGION_SHINGLES, find_links
from caseatlas.llm.shingles import ShingleSimilarity
from caseatlas.llm.tasks import map_documents, pack_arrays
from caseatlas.operators.components import find_components
from caseatlas.session import ScratchSpace, materialize


def group_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    capacity: int = MAX_REGION_SHINGLES,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of``.

    ``component_id`` is the lowest id in the connected component, and ``copy_of`` is the lowest id
    with an identical shingle set. Sets are deduplicated before the join: ``islands`` builds the
    initial regions, and ``metric_join`` finds all links, with about ``capacity`` shingles per task.

    Texts that are null or have no words have no shingles and never match, even each other. Rows are
    deduplicated by id, and null ids are dropped. Texts longer than ``capacity`` are still compared
    in full. Other columns are ignored, and empty input produces empty output.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        exact_groups = materialize(_group_identical_sets(docs, similarity, scratch))
        shingle_sets = scratch.materialize(
            _get_candidate_sets(docs, exact_groups, similarity, scratch)
        )
        links = find_links(
            find_candidate_components(shingle_sets, similarity, scratch),
            similarity,
            scratch,
            capacity,
        )
        components = find_components(links).links.toDF("copy_of", "lowest")
    labelled = salted_lookup_join(exact_groups, components, "copy_of", "doc_id")
    component_id = F.coalesce("lowest", "copy_of").alias("component_id")
    return labelled.select("doc_id", "n_shingles", component_id, "copy_of")


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep rows whose ``doc_id`` is null or the lowest in its near-duplicate group."""
    duplicate_col = unique_column_name(docs, "surplus")
    duplicates = group_near_duplicates(docs, similarity).filter(
        "doc_id != component_id"
    )
    duplicates = materialize(
        duplicates.select("doc_id", F.lit(True).alias(duplicate_col))
    )
    flagged = left_join_null_safe(docs, broadcast_if_small(duplicates), ["doc_id"])
    return flagged.filter(F.col(duplicate_col).isNull()).drop(duplicate_col)


def _group_identical_sets(
    docs: DataFrame, similarity: ShingleSimilarity, scratch: ScratchSpace
) -> DataFrame:
    schema = "doc_id long, n_shingles long, fingerprint binary"
    fingerprints = map_documents(
        docs, partial(_compute_fingerprints, similarity), schema
    )
    fingerprints = scratch.materialize(fingerprints.dropDuplicates(["doc_id"]))
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first")
    )
    exact_groups = salted_lookup_join(
        fingerprints, representatives, "fingerprint", "doc_id"
    )
    copy_of = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id"))
    return exact_groups.select("doc_id", "n_shingles", copy_of.alias("copy_of"))


def _get_candidate_sets(
    docs: DataFrame,
    exact_groups: DataFrame,
    similarity: ShingleSimilarity,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return one shingle set per group, pruning sets with too many singleton shingles to match."""
    n_shingles = exact_groups.agg(F.sum("n_shingles")).first()[0] or 0
    singleton_counts = count_singleton_shingles(docs, similarity, n_shingles)
    representatives = exact_groups.filter("doc_id = copy_of AND n_shingles > 0").join(
        singleton_counts, "doc_id", "left"
    )
    max_overlap = F.col("n_shingles") - F.coalesce("n_private", F.lit(0))
    candidates = representatives.filter(
        100 * max_overlap >= similarity.percent * F.col("n_shingles")
    )
    ids = broadcast_if_small(scratch.materialize(candidates.select("doc_id")))
    schema = "doc_id long, n_shingles long, shingles binary"
    shingle_sets = map_documents(
        docs.join(ids, "doc_id", "left_semi"),
        partial(_compute_shingle_sets, similarity),
        schema,
    )
    return shingle_sets.filter("n_shingles > 0")


def _compute_fingerprints(
    similarity: ShingleSimilarity, block: pa.RecordBatch
) -> pa.RecordBatch:
    shingle_sets = similarity.sets(block["text"])
    fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
    return pa.record_batch(
        {**_shingle_count_columns(block, shingle_sets), "fingerprint": fingerprints}
    )


def _compute_shingle_sets(
    similarity: ShingleSimilarity, block: pa.RecordBatch
) -> pa.RecordBatch:
    shingle_sets = similarity.sets(block["text"])
    return pa.record_batch(
        {
            **_shingle_count_columns(block, shingle_sets),
            "shingles": pack_arrays(shingle_sets),
        }
    )


def _shingle_count_columns(
    block: pa.RecordBatch, shingle_sets: list[np.ndarray]
) -> dict:
    return {
        "doc_id": block["doc_id"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
    }
