"""HNSW-indexed vector shards and cosine similarity matching between shards."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from caseatlas.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_run_ids,
    concat_ranges,
    find_runs,
)
from caseatlas.llm.hnsw import HnswGraph, assign_levels, unpack

_INSERT_BATCH_SIZE = 512
_N_PROBES = 400
# Limit on the number of cells in each cosine similarity matrix.
_MAX_MATRIX_CELLS = 1 << 21
# Tolerance for rounding error in the graph's cosine similarities and in angles.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class VectorShard:
    """Vectors grouped into clusters, each with a leader (a graph node) and vectors that match it.

    Two vectors match if their cosine similarity is at least ``min_cosine``. Near-duplicates
    collapse into one node, so they cannot trap a graph search. ``bounds`` holds the cluster offsets
    into ``ids`` and ``vectors``; each cluster starts with its leader.
    """

    ids: np.ndarray
    vectors: np.ndarray
    bounds: np.ndarray
    layers: list[np.ndarray]
    min_cosine: float

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, min_cosine: float
    ) -> VectorShard:
        """Index non-zero, finite vectors. The result is independent of input order."""
        hashes = mix64(ids.astype(np.uint64) + np.uint64(1))
        order = np.argsort(hashes)
        ids, vectors, unit_vectors = (
            ids[order],
            vectors[order],
            _l2_normalize(vectors[order]),
        )
        graph = HnswGraph(unit_vectors[:0], [])
        cluster_ids = np.zeros(len(ids), np.int64)
        for level, run in zip(*find_runs(assign_levels(hashes[order])), strict=True):
            for block in _iter_blocks(
                np.arange(run.start, run.stop), _INSERT_BATCH_SIZE
            ):
                cluster_ids[block] = _insert(
                    graph, unit_vectors[block], level, min_cosine + _TOLERANCE
                )
        order = np.argsort(cluster_ids, kind="stable")
        bounds = lengths_to_offsets(np.bincount(cluster_ids))
        return cls(ids[order], vectors[order], bounds, graph.layers, min_cosine)

    @cached_property
    def units(self) -> np.ndarray:
        return _l2_normalize(self.vectors)

    @cached_property
    def graph(self) -> HnswGraph:
        return HnswGraph(self.units[self.bounds[:-1]], self.layers)

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def radii(self) -> np.ndarray:
        """The maximum angle between each cluster's leader and its members."""
        leaders = self.units[self.bounds[:-1].repeat(self.sizes)]
        angles = _cosines_to_angles(np.einsum("ij,ij->i", self.units, leaders))
        return np.maximum.reduceat(angles, self.bounds[:-1])

    def beam_that_finds(self, share: float, beam_width: int) -> int:
        """Increase the beam width until recall on synthetic probes reaches ``share``.

        Each probe lies at the ``min_cosine`` threshold from a randomly chosen target node.
        """
        rng = np.random.default_rng(0)
        targets = rng.integers(len(self.graph), size=_N_PROBES)
        target_vectors = self.units[self.bounds[targets]]
        orthogonal = rng.normal(size=target_vectors.shape)
        orthogonal -= (
            target_vectors * np.einsum("ij,ij->i", orthogonal, target_vectors)[:, None]
        )
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(
            min=_TOLERANCE
        )
        probes = (
            self.min_cosine * target_vectors
            + np.sqrt(1 - self.min_cosine**2) * orthogonal
        )
        while (self.graph.search(probes, beam_width)[0] == targets[:, None]).any(
            axis=1
        ).mean() < share:
            beam_width += (beam_width + 1) // 2
        return beam_width

    def nearby_bundles(self, other: VectorShard, beam_width: int) -> np.ndarray:
        """Query ``other`` with every vector and return the cluster pairs that may contain a match.

        A query whose candidates fill more than half the beam is retried with twice the beam width.
        """
        max_angles = np.minimum(np.arccos(self.min_cosine) + other.radii, np.pi)
        thresholds = np.cos(max_angles) - _TOLERANCE
        cluster_ids = lengths_to_run_ids(self.sizes)
        pending, pairs = np.arange(len(self.ids)), []
        while len(pending):
            to_retry = []
            for block in _iter_blocks(pending, other.graph.block_size(beam_width)):
                nodes, cosines = other.graph.search(self.units[block], beam_width)
                is_candidate = cosines >= thresholds[nodes]
                pairs.append(
                    np.unique(
                        cluster_ids[block[is_candidate.nonzero()[0]]] << 32
                        | nodes[is_candidate]
                    )
                )
                to_retry.append(
                    block[
                        (2 * is_candidate.sum(axis=1) > beam_width)
                        & (beam_width < len(other.graph))
                    ]
                )
            pending = np.concatenate(to_retry)
            beam_width = 2 * beam_width
        return np.column_stack(np.divmod(np.concatenate(pairs), 1 << 32))

    def verify(
        self, other: VectorShard, pairs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Verify candidate cluster pairs in double precision, without materializing vector pairs.

        Returns the match count per vector for this shard and for ``other``, and the cluster pairs
        with at least one match. If a vector's angle to a leader plus that cluster's radius is
        within the threshold, it matches the whole cluster by the triangle inequality.
        """
        self_counts = np.zeros_like(self.ids)
        other_counts = np.zeros_like(other.ids)
        pairs = np.unique(pairs, axis=0)
        has_match = np.zeros(len(pairs), bool)
        for cluster, run in zip(*find_runs(pairs[:, 0]), strict=True):
            rows = slice(*self.bounds[cluster : cluster + 2])
            other_clusters = pairs[run, 1]
            columns = concat_ranges(
                other.bounds[other_clusters], other.sizes[other_clusters]
            )
            max_angles = (
                _cosines_to_angles(other.units[columns] @ self.units[rows.start])
                + self.radii[cluster]
            )
            matches_all = max_angles < np.arccos(self.min_cosine) - _TOLERANCE
            match_counts = matches_all * self.sizes[cluster]
            self_counts[rows] += matches_all.sum()
            for block in _iter_blocks(
                np.flatnonzero(~matches_all),
                _MAX_MATRIX_CELLS // self.sizes[cluster] + 1,
            ):
                matches = (
                    self.units[rows] @ other.units[columns[block]].T >= self.min_cosine
                )
                self_counts[rows] += matches.sum(axis=1)
                match_counts[block] = matches.sum(axis=0)
            other_counts[columns] += match_counts
            has_match[run] = (
                np.add.reduceat(
                    match_counts, lengths_to_offsets(other.sizes[other_clusters])[:-1]
                )
                > 0
            )
        return self_counts, other_counts, pairs[has_match]

    def count_exactly(self, queries: np.ndarray) -> np.ndarray:
        """Count the matches in this shard for each unit-length query vector, by brute force."""
        counts = np.zeros(len(queries), np.int64)
        for block in _iter_blocks(
            np.arange(len(queries)), _MAX_MATRIX_CELLS // len(self.ids) + 1
        ):
            counts[block] = (queries[block] @ self.units.T >= self.min_cosine).sum(
                axis=1
            )
        return counts


def _iter_blocks(items: np.ndarray, block_size: int) -> Iterator[np.ndarray]:
    return (
        items[start : start + block_size] for start in range(0, len(items), block_size)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow or underflow when squaring very large or very small values.
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))


def _insert(
    graph: HnswGraph, unit_vectors: np.ndarray, level: int, cluster_threshold: float
) -> np.ndarray:
    """Assign each vector to a cluster and return the cluster ids.

    A vector joins an existing node or an earlier leader in the batch if their cosine similarity is
    at least ``cluster_threshold``. Otherwise it is inserted into the graph as a new leader.
    """
    beams = graph.descend(unit_vectors, level=level)
    nearest_nodes, cosines = unpack(beams[0][:, 0])
    is_leader = cosines < cluster_threshold
    is_similar = np.tril(unit_vectors @ unit_vectors.T >= cluster_threshold, -1)
    leader_indices = np.arange(len(unit_vectors))
    for i in np.flatnonzero(is_leader & is_similar.any(axis=1)):
        if (similar_leaders := np.flatnonzero(is_similar[i] & is_leader)).size:
            is_leader[i], leader_indices[i] = False, similar_leaders[0]
    nearest_nodes[is_leader] = len(graph) + np.arange(is_leader.sum())
    graph.insert(unit_vectors[is_leader], [beam[is_leader] for beam in beams])
    return nearest_nodes[leader_indices]
