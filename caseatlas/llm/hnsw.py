"""A hierarchical navigable small-world (HNSW) graph, based on Malkov and Yashunin (2018).

Inserts and queries are batched so that each step is a single array operation. Nodes are inserted
in descending level order, so each layer holds a prefix of the nodes.
"""

from __future__ import annotations

import numpy as np

from caseatlas.llm.arrays import concat_ranges

# In each layer, a node has up to this many forward links and as many reverse links.
DEGREE = 16
_EF_CONSTRUCTION = 40
_NO_NODE = -1
# Memory budget for a layer search, which uses one byte per (query, node) pair.
_SEARCH_BUFFER_BYTES = 16 << 20

# A beam entry packs distance, node and an expanded flag into one integer that sorts by distance.
_DISTANCE_SCALE = 1 << 29
_NO_ENTRY = np.iinfo(np.int64).max


def assign_levels(hashes: np.ndarray) -> np.ndarray:
    """Map each 64-bit hash to a top layer, so that a layer has 1 / DEGREE of the nodes below."""
    uniform = ((hashes >> np.uint64(11)) + 1.0) / 2.0**53
    return (-np.log(uniform) / np.log(DEGREE)).astype(np.int64)


class HnswGraph:
    """An index of float32 unit ``vectors``, with one adjacency array per layer, bottom first."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    def __len__(self) -> int:
        return len(self.vectors)

    def block_size(self, beam_width: int) -> int:
        """Return the number of queries to search per batch."""
        return (
            _SEARCH_BUFFER_BYTES
            // (len(self) + 32 * beam_width + 8 * DEGREE * self.vectors.shape[1])
            + 1
        )

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's approximate nearest neighbours and their cosines, with -inf for
        missing results. If ``beam_width`` is at least the graph size, return every node.
        """
        if beam_width >= len(self):
            cosines = queries.astype(np.float32) @ self.vectors.T
            return np.broadcast_to(np.arange(len(self)), cosines.shape), cosines
        return unpack(self.descend(queries, beam_width)[0])

    def descend(
        self, queries: np.ndarray, beam_width: int = _EF_CONSTRUCTION, level: int = 0
    ) -> list:
        """Return the beams for layers 0 to ``level``, using greedy search in the layers above."""
        queries = queries.astype(np.float32)
        if not len(self):
            return [np.full((len(queries), beam_width), _NO_ENTRY)] * (level + 1)
        beams = [_pack_candidates(queries @ self.vectors[:1].T, 0)]
        for layer in reversed(range(len(self.layers))):
            width = beam_width if layer <= level else 1
            beams.append(self._walk(queries, beams[-1], self.layers[layer], width))
        return beams[::-1][: level + 1]

    def insert(self, vectors: np.ndarray, beams: list[np.ndarray]) -> None:
        """Insert nodes into each layer in ``beams``, linking them to and from earlier nodes."""
        vectors = vectors.astype(np.float32)
        new_ids = len(self) + np.arange(len(vectors))
        self.vectors = np.concatenate([self.vectors, vectors])
        batch_candidates = np.where(
            new_ids < new_ids[:, None],
            _pack_candidates(vectors @ vectors.T, new_ids),
            _NO_ENTRY,
        )
        self.layers += [np.zeros((0, 2 * DEGREE), np.int32)] * (
            len(beams) - len(self.layers)
        )
        for layer, beam in enumerate(beams):
            neighbours = self._diverse(
                *unpack(
                    np.sort(np.hstack([beam, batch_candidates]))[:, :_EF_CONSTRUCTION]
                )
            )
            new_links = np.hstack(
                [neighbours, np.full_like(neighbours, _NO_NODE)]
            ).astype(np.int32)
            self.layers[layer] = np.concatenate([self.layers[layer], new_links])
            self._link_back(
                self.layers[layer][:, DEGREE:],
                neighbours.ravel(),
                new_ids.repeat(DEGREE),
            )

    def _walk(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        links: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Beam-search one layer, expanding the nearest unexpanded node until none remain."""
        beams = np.full((len(queries), beam_width), _NO_ENTRY)
        beams[:, : entry_points.shape[1]] = np.where(
            entry_points == _NO_ENTRY, entry_points, entry_points & ~1
        )
        # The last column is a sentinel for _NO_NODE.
        seen = np.zeros((len(queries), len(links) + 1), bool)
        active = np.arange(len(queries))
        seen[active[:, None], unpack(entry_points)[0]] = seen[:, _NO_NODE] = True
        while len(active):
            active_beams = beams[active]
            rows = np.arange(len(active))
            nearest = (active_beams & 1).argmin(axis=1)
            active_beams[rows, nearest] |= 1
            neighbours = links[(active_beams[rows, nearest] & 0xFFFFFFFF) >> 1]
            cosines = (
                self.vectors.take(neighbours, axis=0) @ queries[active, :, None]
            )[..., 0]
            candidates = _pack_candidates(cosines, neighbours)
            candidates[seen[active[:, None], neighbours]] = _NO_ENTRY
            seen[active[:, None], neighbours] = True
            beams[active] = active_beams = np.sort(
                np.hstack([active_beams, candidates])
            )[:, :beam_width]
            active = active[~(active_beams & 1).all(axis=1)]
        return beams

    def _diverse(self, nodes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Select neighbours from sorted candidates: first those closer to the new node than to any
        already selected, which keeps clusters connected, then the nearest pruned candidates.
        """
        vectors = self.vectors[nodes]
        pairwise_cosines = vectors @ vectors.transpose(0, 2, 1)
        pruned = nodes == _NO_NODE
        for rank in range(nodes.shape[1] - 1):
            remaining = slice(rank + 1, None)
            is_closer = pairwise_cosines[:, rank, remaining] > cosines[:, remaining]
            pruned[:, remaining] |= is_closer & ~pruned[:, rank, None]
        return np.take_along_axis(
            nodes, np.argsort(pruned, kind="stable")[:, :DEGREE], axis=1
        )

    def _link_back(
        self, reverse_links: np.ndarray, targets: np.ndarray, sources: np.ndarray
    ) -> None:
        """Update reverse links in place, keeping the ``DEGREE`` nearest sources of each target."""
        affected = np.unique(targets[targets != _NO_NODE])
        nodes = np.concatenate([targets, affected.repeat(DEGREE)])
        neighbours = np.concatenate([sources, reverse_links[affected].ravel()])
        is_valid = (nodes != _NO_NODE) & (neighbours != _NO_NODE)
        nodes = nodes[is_valid]
        neighbours = neighbours[is_valid]
        cosines = np.einsum("ij,ij->i", self.vectors[nodes], self.vectors[neighbours])
        order = np.lexsort([-cosines, nodes])
        counts = np.unique(nodes, return_counts=True)[1]
        ranks = concat_ranges(np.zeros_like(counts), counts)
        top_idx = order[ranks < DEGREE]
        reverse_links[nodes[top_idx], ranks[ranks < DEGREE]] = neighbours[top_idx]


def unpack(beams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode beam entries into node ids and cosines, nearest first."""
    missing = beams == _NO_ENTRY
    nodes = (beams & 0xFFFFFFFF) >> 1
    cosines = 1 - (beams >> 32) / _DISTANCE_SCALE
    return np.where(missing, _NO_NODE, nodes), np.where(missing, -np.inf, cosines)


def _pack_candidates(cosines: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    return ((1 - cosines) * _DISTANCE_SCALE).astype(np.int64) << 32 | nodes << 1
