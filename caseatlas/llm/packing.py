"""Bin-pack tokenized documents into training sequences, splitting only oversized documents."""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseatlas.llm.arrays import lengths_to_run_ids, concat_ranges
from caseatlas.llm.frames import (
    left_join_null_safe,
    unique_column_name,
    with_exclusive_cumsum,
)
from caseatlas.llm.packing_plan import SlotRange, plan_sequences, assign_slots
from caseatlas.llm.tasks import map_documents
from caseatlas.llm.tokenizing import Vocabulary
from caseatlas.session import ScratchSpace

SEQUENCE_LENGTH = 2048


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each text and split it into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be shorter than the capacity. Each chunk has ``doc_id``,
    ``piece``, ``start``, ``length``, the checksum ``ids_crc32`` and, if ``with_ids``, its ``ids``.
    Null or empty text yields one chunk containing only the end token. Duplicate rows and null ids
    are kept, so a document repeated in a mix is trained on again. Other columns are ignored.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_documents(
        docs.select(F.col("doc_id").cast("long"), "text"),
        partial(
            _chunk_block, vocabulary=vocabulary, capacity=capacity, with_ids=with_ids
        ),
        f"{schema}, ids array<int>" if with_ids else schema,
    )


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    large_share: float = 1 / 3,
    n_groups: int = 256,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, with no gaps between chunks.

    Planning uses only the length histogram, which has at most ``capacity`` rows regardless of
    corpus size; see ``packing_plan``. Chunks of the same length are ranked by id and assigned to
    slots by rank. Empty input produces empty output.
    """
    spark = chunks.sparkSession
    rank_col = unique_column_name(chunks, "rank")
    slots_col = unique_column_name(chunks, "slots")
    with ScratchSpace(spark) as scratch:
        chunks = scratch.materialize(chunks)
        valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
        histogram = dict(chunks.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length from 1 to {capacity}"
            )
        ranked = with_exclusive_cumsum(
            chunks, rank_col, F.lit(1), ["length"], ["doc_id", "piece"]
        )

    slot_ranges = assign_slots(
        plan_sequences(histogram, capacity, large_share, n_groups)
    )
    columns = (
        np.array(list(slot_ranges), np.int64).reshape(-1, len(SlotRange._fields)).T
    )
    plan = spark.createDataFrame(
        pa.table(dict(zip(SlotRange._fields, columns, strict=True)))
    )
    slots_by_length = plan.groupBy("length").agg(
        F.collect_list(F.struct(*SlotRange._fields)).alias(slots_col)
    )
    # Safe to broadcast: the plan's size depends only on the capacity and the number of groups.
    joined = left_join_null_safe(ranked, F.broadcast(slots_by_length), ["length"])
    matching_range = F.array_max(
        F.filter(slots_col, lambda slot: slot.first_rank <= F.col(rank_col))
    )
    slot_range = F.col(slots_col)
    slot_index = F.col(rank_col) - slot_range.first_rank
    placement = {
        "sequence_id": slot_range.first_sequence
        + F.call_function("div", slot_index, slot_range.times),
        "offset": slot_range.offset + slot_index % slot_range.times * F.col("length"),
    }
    return (
        joined.withColumn(slots_col, matching_range)
        .withColumns(placement)
        .drop(rank_col, slots_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids``, with the ``doc_ids`` and ``offsets`` of its chunks.

    The chunks must have been created with ``with_ids=True``.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.flatten(chunks["ids"]).alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def _chunk_block(
    block: pa.RecordBatch, vocabulary: Vocabulary, capacity: int, with_ids: bool
) -> pa.RecordBatch:
    token_ids, doc_offsets = vocabulary.encode(block["text"])
    doc_lengths = np.diff(doc_offsets)
    chunk_counts = -(-doc_lengths // capacity)
    doc_index = lengths_to_run_ids(chunk_counts)
    chunk_index = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = (
        doc_lengths[doc_index] - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    chunk_offsets = np.append(doc_offsets[doc_index] + starts, len(token_ids))
    columns = {
        "doc_id": block["doc_id"].take(doc_index),
        "piece": chunk_index.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids_crc32": [
            zlib.crc32(chunk) for chunk in np.split(token_ids, chunk_offsets[1:-1])
        ],
    }
    if with_ids:
        columns["ids"] = pa.ListArray.from_arrays(
            chunk_offsets.astype(np.int32), token_ids.astype(np.int32)
        )
    return pa.record_batch(columns)
