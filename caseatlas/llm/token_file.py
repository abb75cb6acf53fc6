"""Read and write token ids in the Zstandard seekable format, with one frame per document.

    document frames   token ids as little-endian unsigned integers, compressed independently
    skippable frame   the index: token id width in bytes (8 bits), then each doc_id (64 bits)
    skippable frame   the seek table: each frame's sizes and checksum, then a footer

Any Zstandard tool can decompress the whole file into the raw stream of token ids.
"""

import struct
from array import array
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from caseatlas.llm.arrays import lengths_to_offsets, find_runs
from caseatlas.llm.tasks import split_by_size

# Seekable format constants. The index can use any skippable magic number except the seek table's.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])

# Adjacent frames are coalesced into reads of about this size.
_READ_BYTES = 2 << 20


class CorruptTokenFileError(OSError):
    """The file was truncated or modified after it was written."""


class TokenFileWriter:
    """Writes documents to a stream. Add them in ascending id order, then call ``finish``."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries = bytearray()
        self.doc_ids = array("q")
        self.n_tokens = self.n_bytes = 0

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._add_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        index = bytes([self._id_bytes]) + np.array(self.doc_ids, "<i8").tobytes()
        self._add_frame(_build_skippable_frame(_INDEX_MAGIC, index), b"")
        footer = _FOOTER.pack(len(self.doc_ids) + 1, _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _add_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            "<III", len(frame), len(uncompressed), _checksum(uncompressed)
        )
        self.n_bytes += len(frame)


class TokenFile:
    """Random-access reader that loads the seek table and index, then reads frames on demand.

    ``doc_ids`` holds each frame's document id, and ``starts`` holds its token offset in the file.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_offset = stream.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._read(footer_offset, _FOOTER.size))
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not n_frames:
            raise CorruptTokenFileError("the file does not end in a seek table")
        table_offset = footer_offset - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._read(table_offset, footer_offset - table_offset), _SEEK_ENTRY_DTYPE
        )
        self._offsets = lengths_to_offsets(self._entries["stored"])
        if self._offsets[-1] + _SKIPPABLE_HEADER.size != table_offset:
            raise CorruptTokenFileError(
                "the seek table does not match the size of the file"
            )
        index = self._read(self._offsets[-2], self._entries["stored"][-1])[
            _SKIPPABLE_HEADER.size :
        ]
        self._id_type = np.dtype(f"<u{index[0]}")
        self.doc_ids = np.frombuffer(index[1:], "<i8")
        self.starts = (
            lengths_to_offsets(self._entries["plain"][:-1]) // self._id_type.itemsize
        )

    def read(self, frame_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each frame's token ids after verifying its checksum. Indices must be ascending."""
        decompressor = zstandard.ZstdDecompressor()
        for run in find_runs(frame_indices - np.arange(len(frame_indices)))[1]:
            for chunk in split_by_size(
                self._entries["stored"][frame_indices[run]], _READ_BYTES
            ):
                chunk_frames = frame_indices[run][chunk]
                start = self._offsets[chunk_frames[0]]
                end = self._offsets[chunk_frames[-1] + 1]
                compressed = memoryview(self._read(start, end - start))
                for size, _, checksum in self._entries[chunk_frames].tolist():
                    try:
                        uncompressed = decompressor.decompress(compressed[:size])
                    except zstandard.ZstdError as error:
                        raise CorruptTokenFileError(
                            f"a frame is damaged: {error}"
                        ) from error
                    if _checksum(uncompressed) != checksum:
                        raise CorruptTokenFileError(
                            "a frame does not match its checksum"
                        )
                    compressed = compressed[size:]
                    yield np.frombuffer(uncompressed, self._id_type)

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptTokenFileError("the file is too short")
        self._stream.seek(int(offset))
        return self._stream.read(int(size))


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
