"""Lazily computed byte, word and line arrays for a batch of texts."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseatlas.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    lengths_to_run_ids,
    concat_ranges,
    hash_spans,
    get_utf8_buffers,
)


class TextBatch:
    """A batch of texts, split into words on ASCII whitespace and into lines on line feeds."""

    def __init__(self, texts: pa.Array):
        self.strings = texts.fill_null("")
        self.bytes, self.offsets = get_utf8_buffers(self.strings)
        self._measured: dict[Callable, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.strings)

    def __getitem__(self, metric: Callable[[TextBatch], np.ndarray]) -> np.ndarray:
        """Return the value of ``metric`` for each text, caching the result."""
        if metric not in self._measured:
            self._measured[metric] = metric(self)
        return self._measured[metric]

    def only(self, mask: np.ndarray) -> TextBatch:
        """Filter the batch with a boolean mask, preserving cached metrics."""
        filtered = TextBatch(self.strings.filter(mask))
        filtered._measured = {
            metric: values[mask] for metric, values in self._measured.items()
        }
        return filtered

    def count_bytes(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the selected bytes in each text, given a boolean mask over all bytes."""
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), self.offsets))

    @cached_property
    def is_space(self) -> np.ndarray:
        return (self.bytes == 0x20) | ((self.bytes >= 0x09) & (self.bytes <= 0x0D))

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """The start offset and length of each word, in bytes."""
        boundary_before = np.concatenate([[True], self.is_space])
        boundary_after = np.concatenate([self.is_space, [True]])
        boundary_before[self.offsets] = boundary_after[self.offsets] = True
        starts = np.flatnonzero(boundary_before[:-1] > self.is_space)
        return starts, np.flatnonzero(boundary_after[1:] > self.is_space) + 1 - starts

    @cached_property
    def word_counts(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.word_spans[0], self.offsets))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return hash_spans(self.bytes, *self.word_spans)

    @cached_property
    def lines(self) -> tuple[pa.Array, np.ndarray]:
        """The flattened lines and the line count per text. An empty text has one line."""
        lines_per_text = pc.split_pattern(self.strings, "\n")
        return lines_per_text.flatten(), pc.list_value_length(lines_per_text).to_numpy()

    def window_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word windows in order, and the window count per text.

        A text with fewer than ``width`` words forms a single window. A text with no words has none.
        """
        word_hashes = self.word_hashes
        word_counts = self.word_counts
        padded = np.zeros(len(word_hashes) + width * (len(self) + 1), np.uint64)
        padded[
            np.arange(len(word_hashes)) + width * lengths_to_run_ids(word_counts)
        ] = word_hashes
        combined = padded[:-width].copy()
        for shift in range(1, width):
            combined *= GOLDEN_GAMMA
            combined += padded[shift : shift - width]
        window_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        return (
            mix64(
                combined[
                    concat_ranges(
                        lengths_to_offsets(word_counts + width)[:-1], window_counts
                    )
                ]
            ),
            window_counts,
        )
