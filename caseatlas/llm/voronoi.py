"""Task-local steps of the metric similarity join, using Voronoi partitioning of shingle sets."""

import numpy as np

from caseatlas.llm.arrays import lengths_to_offsets, concat_ranges, union_components
from caseatlas.llm.shingles import ShingleSimilarity

N_PIVOTS = 8
# Added to the distance bound so that rounding cannot drop a pair exactly one radius apart.
_TOLERANCE = 1e-9


class SetSpace:
    """Non-empty sets under Jaccard distance, with their current component ``labels``."""

    def __init__(
        self, sets: list[np.ndarray], groups: np.ndarray, similarity: ShingleSimilarity
    ):
        self._similarity = similarity
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._starts = lengths_to_offsets(self._sizes)
        vocabulary, self._codes = np.unique(np.concatenate(sets), return_inverse=True)
        self._in_pivot = np.zeros(len(vocabulary), bool)
        _, first_indices, group_indices = np.unique(
            groups, return_index=True, return_inverse=True
        )
        self.labels = first_indices[group_indices]

    def divide(self, pivots: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Union members with their matching pivots and return a partition membership mask.

        The mask has a row per pivot and a column per member. A member belongs to the partition of
        its nearest pivot and is replicated to each earlier pivot at most two radii further away. By
        the triangle inequality, two matching members then share the earlier of their home partitions.
        """
        sizes = self._sizes[members]
        codes = self._codes[concat_ranges(self._starts[members], sizes)]
        offsets = lengths_to_offsets(sizes)[:-1]
        intersection_sizes = np.zeros((len(pivots), len(members)), np.int64)
        for row, pivot in enumerate(pivots):
            pivot_codes = self._codes[self._starts[pivot] : self._starts[pivot + 1]]
            self._in_pivot[pivot_codes] = True
            intersection_sizes[row] = np.add.reduceat(
                self._in_pivot[codes], offsets, dtype=np.int64
            )
            self._in_pivot[pivot_codes] = False
        union_sizes = self._sizes[pivots, None] + sizes - intersection_sizes
        rows, columns = np.nonzero(
            100 * intersection_sizes >= self._similarity.percent * union_sizes
        )
        union_components(self.labels, pivots[rows], members[columns])

        distances = 1 - intersection_sizes / union_sizes
        within_bound = (
            distances - distances.min(axis=0)
            <= 2 * self._similarity.radius + _TOLERANCE
        )
        return within_bound & (
            np.arange(len(pivots))[:, None] <= distances.argmin(axis=0)
        )

    def connect(self) -> None:
        """Find connected components by splitting partitions until each holds a single component.

        Pivots are chosen outside a partition's largest component, whose members need not be
        compared with each other. Pivots are removed once compared with every member. If the
        partitions overlap so much that splitting would add work, the remaining members stay together.
        """
        pending = [np.arange(len(self.labels))]
        while pending:
            members = pending.pop()
            if len(members) < 2:
                continue
            components, sizes = np.unique(self.labels[members], return_counts=True)
            if len(components) == 1:
                continue
            pivot_indices = np.flatnonzero(
                self.labels[members] != components[sizes.argmax()]
            )[:N_PIVOTS]
            partition_masks = np.delete(
                self.divide(members[pivot_indices], members), pivot_indices, axis=1
            )
            remaining = np.delete(members, pivot_indices)
            should_split = (partition_masks.sum(axis=1) ** 2).sum() < len(
                remaining
            ) ** 2
            pending += (
                [remaining[mask] for mask in partition_masks]
                if should_split
                else [remaining]
            )
