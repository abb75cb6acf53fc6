"""Store a tokenized corpus as a folder of seekable files (see ``token_file``) and a manifest.

Tasks write through ``pyarrow.fs``, using unique file names for each attempt. The manifest lists
only files from committed attempts, and readers rely solely on the manifest, so orphaned files from
a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseatlas.llm.arrays import lengths_to_offsets
from caseatlas.llm.frames import with_exclusive_cumsum
from caseatlas.llm.tasks import (
    split_by_size,
    pack_arrays,
    configure_session,
    iter_text_blocks,
)
from caseatlas.llm.token_file import TokenFile, TokenFileWriter
from caseatlas.llm.tokenizing import Vocabulary
from caseatlas.locations import Location
from caseatlas.session import shuffle_partitions

_MANIFEST_SCHEMA = "file string, first_doc_id long, n_documents long, n_tokens long"
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """Tokenized documents in ascending ``doc_id`` order, in a folder accessible to all tasks."""

    spark: SparkSession
    path: str

    def write(
        self, docs: DataFrame, vocabulary: Vocabulary, file_bytes: int = 128 << 20
    ) -> None:
        """Tokenize the documents and write them to files of up to roughly ``file_bytes``.

        A null or empty text is stored as just the end-of-document token. Rows are deduplicated by
        ``doc_id``, and rows with a null id are dropped because they cannot be looked up. Empty
        input produces an empty store. Long texts are never split across frames, and other columns
        are ignored. The write fails if the folder already has a manifest.
        """
        configure_session(self.spark)
        valid_docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
            "doc_id IS NOT NULL"
        )
        sorted_docs = valid_docs.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        write_partition = partial(
            _write_files, self._folder.make().uri, vocabulary, file_bytes
        )
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            str(self._folder / "manifest")
        )

    def files(self) -> DataFrame:
        """Return the manifest with each file's 1-based ``number`` and token offset ``start``."""
        manifest = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            str(self._folder / "manifest")
        )
        window = Window.partitionBy(F.lit(0)).orderBy("first_doc_id")
        start = F.sum("n_tokens").over(window) - F.col("n_tokens")
        return manifest.withColumns(
            {"number": F.row_number().over(window), "start": start}
        )

    def read(
        self, requested_docs: DataFrame | None = None, as_bytes: bool = False
    ) -> DataFrame:
        """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

        If ``requested_docs`` is given, only the frames for its ``doc_id`` values are fetched and
        decompressed; ids missing from the store are skipped. ``as_bytes`` returns ``ids`` as one
        binary value of little-endian 32-bit integers instead of an array. A corrupt frame fails
        the read.
        """
        configure_session(self.spark)
        requests = (
            self.files() if requested_docs is None else self._requests(requested_docs)
        )
        ids_type = "binary" if as_bytes else "array<int>"
        return requests.repartition(shuffle_partitions(self.spark)).mapInArrow(
            partial(_read_files, self._folder.uri, as_bytes),
            f"doc_id long, start long, n_tokens long, ids {ids_type}",
        )

    @property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    def _requests(self, requested_docs: DataFrame) -> DataFrame:
        """Return the files that may contain the requested documents, with the ``doc_ids`` to read.

        A document's file number is the count of files whose ``first_doc_id`` is at most its id.
        """
        files = self.files()
        file_starts = files.select(
            F.col("first_doc_id").alias("doc_id"), F.lit(0).alias("asked")
        )
        requested_ids = (
            requested_docs.select("doc_id", F.lit(1))
            .filter("doc_id IS NOT NULL")
            .distinct()
        )
        tagged_ids = file_starts.union(requested_ids)
        tagged_ids = with_exclusive_cumsum(
            tagged_ids, "number", 1 - F.col("asked"), [], ["doc_id", "asked"]
        )
        # Bucket by id range to cap each list at 2^20 ids, however many are requested from one file.
        buckets = tagged_ids.filter("asked = 1").groupBy(
            "number", F.shiftright("doc_id", 20).alias("span")
        )
        return files.join(
            buckets.agg(F.collect_list("doc_id").alias("doc_ids")), "number"
        )


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe="/:@"))


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[int, np.ndarray]]:
    previous_doc_id = None
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            token_ids, offsets = vocabulary.encode(batch["text"][block])
            for doc_id, doc_tokens in zip(
                batch["doc_id"][block].to_pylist(), np.split(token_ids, offsets[1:-1])
            ):
                if doc_id != previous_doc_id:
                    yield doc_id, doc_tokens
                previous_doc_id = doc_id


def _write_files(
    folder: str,
    vocabulary: Vocabulary,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    documents = _tokenize_batches(batches, vocabulary)
    for first_doc in documents:
        file_name = f"tokens_{first_doc[0]:020}_{uuid.uuid4().hex[:12]}.zst"
        with fs.open_output_stream(f"{root}/{file_name}", compression=None) as stream:
            writer = TokenFileWriter(
                stream, id_bytes=2 if vocabulary.largest_id < 1 << 16 else 4
            )
            for doc_id, token_ids in chain([first_doc], documents):
                writer.add(doc_id, token_ids)
                if writer.n_bytes >= file_bytes:
                    break
            writer.finish()
        counts = {"n_documents": len(writer.doc_ids), "n_tokens": writer.n_tokens}
        yield pa.RecordBatch.from_pylist(
            [{"file": file_name, "first_doc_id": first_doc[0], **counts}]
        )


def _read_files(
    folder: str, as_bytes: bool, requests: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    for request in chain.from_iterable(batch.to_pylist() for batch in requests):
        with fs.open_input_file(f"{root}/{request['file']}") as stream:
            reader = TokenFile(stream)
            frame_indices = np.flatnonzero(
                np.isin(reader.doc_ids, request.get("doc_ids", reader.doc_ids))
            )
            token_counts = np.diff(reader.starts)[frame_indices]
            for chunk in split_by_size(token_counts, _TOKENS_PER_BATCH):
                token_ids = [
                    doc_tokens.astype("<i4")
                    for doc_tokens in reader.read(frame_indices[chunk])
                ]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[frame_indices[chunk]],
                        "start": request["start"] + reader.starts[frame_indices[chunk]],
                        "n_tokens": token_counts[chunk],
                        "ids": (
                            pack_arrays(token_ids)
                            if as_bytes
                            else _to_list_array(token_ids, token_counts[chunk])
                        ),
                    }
                )


def _to_list_array(arrays: list[np.ndarray], lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), np.concatenate(arrays)
    )
