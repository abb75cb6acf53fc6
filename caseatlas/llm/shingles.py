"""Word shingling and the similarity threshold for near-duplicate detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseatlas.llm.arrays import lengths_to_offsets, run_start_mask
from caseatlas.llm.tasks import iter_text_blocks
from caseatlas.llm.texts import TextBatch


@dataclass(frozen=True)
class ShingleSimilarity:
    """A minimum Jaccard similarity, ``percent``, over sets of ``words``-word shingles.

    Only ASCII letters are lowercased. A text with fewer words forms a single shingle. Shingles are
    compared by 64-bit hash, so a collision affects the result only within a pair of documents.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words must be positive, and percent above 0 and at most 100"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between two matching documents."""
        return (100 - self.percent) / 100

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        shingle_sets = []
        for block in iter_text_blocks(texts):
            hashes, counts = TextBatch(pc.ascii_lower(texts[block])).window_hashes(
                self.words
            )
            for doc_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
                doc_hashes.sort()
                shingle_sets.append(doc_hashes[run_start_mask(doc_hashes)])
        return shingle_sets
