"""Split a corpus into candidate components that no link crosses: the metric join's initial regions.

Pivots cannot do this initial split. Unrelated documents are all at a Jaccard distance of nearly 1
from every pivot, so each would fall in every region's window. Two exact filters are used instead:

1. Singleton filter: a document has no links if the fraction of its shingles that occur in no other
   document exceeds the radius.
2. Prefix filter: with shingles ordered from rare to common, linked documents share a prefix shingle.

Shingle frequencies are counted over all documents. Each block sends one request per distinct
shingle and gets one response, so the load from a hot shingle is bounded by the number of blocks.
Counts are keyed by a truncated hash; a collision only overestimates a frequency, which is safe.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseatlas.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_run_ids,
    find_runs,
)
from caseatlas.llm.frames import salted_lookup_join, salt_bucket
from caseatlas.llm.shingles import ShingleSimilarity
from caseatlas.llm.tasks import map_documents, pack_arrays, unpack_arrays
from caseatlas.operators.components import find_components
from caseatlas.session import ScratchSpace

# Approximate number of shingles that a task counts at a time.
_SHINGLES_AT_ONCE = 500_000
_BLOCK_BYTES = 8 << 20


def count_singleton_shingles(
    docs: DataFrame, similarity: ShingleSimilarity, n_shingles: int
) -> DataFrame:
    """Return ``n_private`` per ``doc_id``: a lower bound on its shingles found in no other row.

    A document can be pruned once its singleton fraction exceeds the radius, so only the shingles
    with the lowest hashes are counted, at a sampling fraction of 1.5 times the radius.
    """
    share = min(1.5 * similarity.radius, 1)
    n_buckets = int(n_shingles * share) // _SHINGLES_AT_ONCE + 1
    emit_shingles = partial(
        _emit_low_hash_shingles, similarity=similarity, share=share, buckets=n_buckets
    )
    postings = map_documents(
        docs, emit_shingles, "bucket long, keys binary, docs binary", _BLOCK_BYTES
    )
    partial_counts = postings.groupBy("bucket").applyInArrow(
        lambda table: _find_singleton_shingles(table, n_buckets),
        "bucket long, docs binary, counts binary",
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        _sum_singleton_counts, "doc_id long, n_private long"
    )


def find_candidate_components(
    shingle_sets: DataFrame, similarity: ShingleSimilarity, scratch: ScratchSpace
) -> DataFrame:
    """Add each shingle set's candidate component as ``region``, dropping isolated sets.

    ``commonness`` is the mean document frequency of a set's shingles, which is highest for the
    original among edited copies.
    """
    n_buckets = (
        shingle_sets.agg(F.sum("n_shingles")).first()[0] or 0
    ) // _SHINGLES_AT_ONCE + 1
    blocks = shingle_sets.withColumn("block", salt_bucket("doc_id", n_buckets)).groupBy(
        "block"
    )
    requests = blocks.applyInArrow(
        lambda table: _build_doc_frequency_requests(table, n_buckets),
        "bucket long, keys binary, counts binary, asker int",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _count_doc_frequencies, "bucket long, asker int, holders binary"
    )
    prefixes = blocks.cogroup(responses.groupBy("asker")).applyInArrow(
        lambda table, block_responses: _select_rarest_shingles(
            table, block_responses, similarity, n_buckets
        ),
        "doc_id long, commonness double, rarest array<long>",
    )
    prefixes = scratch.materialize(prefixes)
    postings = prefixes.select("doc_id", F.explode("rarest").alias("shingle"))
    anchors = postings.groupBy("shingle").agg(F.min("doc_id").alias("anchor"))
    edges = salted_lookup_join(postings, anchors, "shingle", "doc_id")
    parent_links = find_components(edges.select("doc_id", "anchor")).links
    components = parent_links.union(
        parent_links.select("parent", "parent").distinct()
    ).toDF("doc_id", "region")
    return components.join(prefixes.drop("rarest"), "doc_id").join(
        shingle_sets, "doc_id"
    )


def _shingle_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Build keys from each shingle's bucket (high 32 bits) and truncated hash (low 32 bits)."""
    return ((shingles >> 32) % buckets << 32 | shingles & 0xFFFFFFFF).astype(np.int64)


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per ``bucket``, packing each column's values into a single binary value."""
    order = np.argsort(buckets, kind="stable")
    bucket_ids, runs = find_runs(buckets[order])
    packed = {
        name: pack_arrays([values[order[run]] for run in runs])
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids, **packed})


def _unpack_and_concat(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.concatenate(unpack_arrays(table[column], dtype))


def _emit_low_hash_shingles(
    block: pa.RecordBatch, similarity: ShingleSimilarity, share: float, buckets: int
) -> pa.RecordBatch:
    shingle_sets = similarity.sets(block["text"])
    hash_cutoff = np.uint64(min(int(share * 2**64), 2**64 - 1))
    sampled = [
        shingles[: shingles.searchsorted(hash_cutoff)] for shingles in shingle_sets
    ]
    keys = _shingle_keys(np.concatenate(sampled), buckets)
    doc_ids = block["doc_id"].to_numpy()[
        lengths_to_run_ids([len(shingles) for shingles in sampled])
    ]
    # Two occurrences prove that a shingle is shared, so drop any further ones.
    order = np.argsort(keys)
    keep_mask = np.ones(len(keys), bool)
    keep_mask[order[2:]] = keys[order[2:]] != keys[order[:-2]]
    return _pack_by_bucket(
        keys[keep_mask] >> 32,
        keys=keys[keep_mask].astype(np.uint32),
        docs=doc_ids[keep_mask],
    )


def _find_singleton_shingles(postings: pa.Table, buckets: int) -> pa.Table:
    keys = _unpack_and_concat(postings, "keys", np.uint32)
    doc_ids = _unpack_and_concat(postings, "docs", np.int64)
    _, key_idx, doc_freqs = np.unique(keys, return_inverse=True, return_counts=True)
    doc_ids, counts = np.unique(doc_ids[doc_freqs[key_idx] == 1], return_counts=True)
    doc_buckets = (mix64(doc_ids.view(np.uint64)) % buckets).astype(np.int64)
    return pa.table(
        _pack_by_bucket(doc_buckets, docs=doc_ids, counts=counts.astype(np.uint32))
    )


def _sum_singleton_counts(found: pa.Table) -> pa.Table:
    doc_ids, doc_idx = np.unique(
        _unpack_and_concat(found, "docs", np.int64), return_inverse=True
    )
    sums = np.bincount(doc_idx, _unpack_and_concat(found, "counts", np.uint32))
    return pa.table({"doc_id": doc_ids, "n_private": sums.astype(np.int64)})


def _build_doc_frequency_requests(shingle_sets: pa.Table, buckets: int) -> pa.Table:
    shingles = _unpack_and_concat(shingle_sets, "shingles", np.uint64)
    keys, counts = np.unique(_shingle_keys(shingles, buckets), return_counts=True)
    columns = {"keys": keys.astype(np.uint32), "counts": counts.astype(np.uint32)}
    requests = pa.table(_pack_by_bucket(keys >> 32, **columns))
    return requests.append_column(
        "asker", pa.repeat(shingle_sets["block"][0], len(requests))
    )


def _count_doc_frequencies(questions: pa.Table) -> pa.Table:
    """Return the document frequencies of each block's requested keys, in request order."""
    requested_keys = unpack_arrays(questions["keys"], np.uint32)
    _, key_idx = np.unique(np.concatenate(requested_keys), return_inverse=True)
    doc_freqs = np.bincount(
        key_idx, _unpack_and_concat(questions, "counts", np.uint32)
    ).astype(np.float32)
    responses = np.split(
        doc_freqs[key_idx],
        lengths_to_offsets([len(keys) for keys in requested_keys])[1:-1],
    )
    return questions.select(["bucket", "asker"]).append_column(
        "holders", pack_arrays(responses)
    )


def _select_rarest_shingles(
    shingle_sets: pa.Table,
    responses: pa.Table,
    similarity: ShingleSimilarity,
    buckets: int,
) -> pa.Table:
    """Select each set's rarest shingles, one more than a match may lack, then drop singletons."""
    shingles = unpack_arrays(shingle_sets["shingles"], np.uint64)
    _, key_idx = np.unique(
        _shingle_keys(np.concatenate(shingles), buckets), return_inverse=True
    )
    all_freqs = _unpack_and_concat(responses.sort_by("bucket"), "holders", np.float32)[
        key_idx
    ]
    mean_freqs, rarest = [], []
    for hashes, start in zip(
        shingles, lengths_to_offsets([len(hashes) for hashes in shingles]), strict=False
    ):
        doc_freqs = all_freqs[start : start + len(hashes)]
        max_missing = len(hashes) * (100 - similarity.percent) // 100
        prefix_idx = np.argsort(doc_freqs, kind="stable")[: max_missing + 1]
        rarest.append(hashes[prefix_idx[doc_freqs[prefix_idx] > 1]].view(np.int64))
        mean_freqs.append(doc_freqs.mean(dtype=float))
    rarest = pa.array(rarest, pa.list_(pa.int64()))
    return pa.table(
        {"doc_id": shingle_sets["doc_id"], "commonness": mean_freqs, "rarest": rarest}
    )
