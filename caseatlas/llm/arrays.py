"""NumPy building blocks that several operators use inside their tasks."""

import numpy as np
import pyarrow as pa
import xxhash

# The multipliers of the SplitMix64 finaliser, and its increment.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer spans are hashed one by one, instead of eight bytes of all spans at a time.
_SHORT_SPAN_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def pack_span_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The first eight bytes of each span as one number. A shorter span is filled with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return (
        eight_from[np.minimum(starts, len(data))] & _LOW_BYTE_MASKS[lengths.clip(0, 8)]
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the whole of each span of bytes."""
    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    spans = np.flatnonzero(lengths <= _SHORT_SPAN_BYTES)
    for done in range(0, _SHORT_SPAN_BYTES, 8):
        left = lengths[spans] - done
        hashes[spans] = mix64(
            hashes[spans] ^ pack_span_prefixes(data, starts[spans] + done, left)
        )
        spans = spans[left > 8]
    for span in np.flatnonzero(lengths > _SHORT_SPAN_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, nulls being empty, and the offsets that bound each text in them."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The offsets that bound consecutive runs of these lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def lengths_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """For each item of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``arange(start, start + count)`` for each start and count, end to end."""
    bounds = lengths_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def run_start_mask(ordered: np.ndarray) -> np.ndarray:
    """Which items differ from the one before."""
    first = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    return first


def find_runs(ordered: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """The value and the extent of each run of equal items."""
    starts = np.flatnonzero(run_start_mask(ordered))
    bounds = [*starts.tolist(), len(ordered)]
    return ordered[starts], list(map(slice, bounds, bounds[1:]))


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of linked items in place. A group's label is its lowest item's number."""
    while (apart := labels[left] != labels[right]).any():
        left, right = left[apart], right[apart]
        ends = labels[left], labels[right]
        np.minimum.at(labels, np.maximum(*ends), np.minimum(*ends))
        while (labels != (shortened := labels[labels])).any():
            labels[:] = shortened
