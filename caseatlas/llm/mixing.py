"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents. A document's virtual finish time is the cumulative
size of its queue, including itself, divided by the source's target. Scheduling documents by finish
time maintains the source proportions throughout the mix, not only in the final totals.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseatlas.llm.frames import (
    left_join_null_safe,
    broadcast_if_small,
    salted_lookup_join,
    unique_column_name,
    with_exclusive_cumsum,
)
from caseatlas.llm.tasks import with_text_columns
from caseatlas.llm.texts import TextBatch
from caseatlas.session import materialize

# Relative tolerance: targets are doubles, so their sum may fall just short of an integer budget.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    ``documents`` has each ``doc_id`` with its ``source``, ``size``, ``source_size`` and ``target``.
    ``schedule`` has one row per sampled occurrence: ``doc_id``, ``source``, ``size``, ``epoch``
    (zero-based), ``finish`` time, and ``start``, the cumulative size of all preceding rows.
    """

    documents: DataFrame
    schedule: DataFrame

    def taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the total sampled size including repeats."""
        sampled_sizes = self.schedule.groupBy("doc_id").agg(
            F.sum("size").alias("taken")
        )
        return self.documents.join(sampled_sizes, "doc_id", "left").fillna(0, ["taken"])

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row of ``docs`` per scheduled occurrence, in no particular order.

        Only rows with duplicate ids are shuffled, for deduplication. To read the mix in order,
        join ``schedule`` instead and sort by ``start``.
        """
        repeats_col = unique_column_name(docs, "times")
        copies_col = unique_column_name(docs, "copies")
        scheduled_counts = self.schedule.groupBy("doc_id").agg(
            F.count("*").alias(repeats_col)
        )
        input_counts = docs.groupBy("doc_id").agg(F.count("*").alias(copies_col))
        counts = materialize(scheduled_counts.join(input_counts, "doc_id"))

        def select_docs(condition: Column) -> DataFrame:
            return docs.join(
                broadcast_if_small(counts.filter(condition).drop(copies_col)), "doc_id"
            )

        deduplicated = select_docs(F.col(copies_col) > 1).dropDuplicates(["doc_id"])
        unique_docs = select_docs(F.col(copies_col) == 1).unionByName(deduplicated)
        return unique_docs.withColumn(
            repeats_col, F.explode(F.sequence(F.lit(1), repeats_col))
        ).drop(repeats_col)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size`` in words (0 for null text).

    Rows are deduplicated by id. Rows with a null id cannot be scheduled and are dropped.
    Other columns are ignored.
    """
    valid_docs = docs.select("doc_id", "source", "text").filter("doc_id IS NOT NULL")
    sizes = with_text_columns(valid_docs, _count_words, "size long")
    deduplicated = sizes.groupBy("doc_id").agg(
        F.min("source").alias("source"), F.max("size").alias("size")
    )
    return materialize(deduplicated)


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    source_index = (
        F.row_number().over(_all_sources_window().orderBy(F.asc_nulls_last("source")))
        - 1
    )
    weight = F.lit([float(weight) for weight in weights])[source_index % len(weights)]
    return sizes.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the corpus size across sources in proportion to ``weights``.

    Each source is capped at ``max_epochs`` passes, and any shortfall is redistributed by weight.
    Null is treated as a regular source. Sources without a positive weight and documents of size 0
    are never sampled. Ties in finish time are broken by id, so results are deterministic regardless
    of partitioning. Sizes may use any unit, such as words or tokens. Documents are never split,
    whatever their length, and empty input produces an empty mix.
    """
    targets = materialize(_compute_source_targets(sizes, weights, budget, max_epochs))
    size_limit = (targets.agg(F.sum("target")).first()[0] or 0) * (1 + _TOLERANCE)
    documents = materialize(salted_lookup_join(sizes, targets, "source", "doc_id"))

    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    queues = documents.filter("size > 0 AND target > 0").withColumn("epoch", epochs)
    queues = queues.withColumn("draw", F.xxhash64("doc_id", "epoch", F.lit(seed)))
    size = F.col("size")
    queues = with_exclusive_cumsum(
        queues, "ahead", size, ["source"], ["epoch", "draw", "doc_id"]
    )
    finish_time = (F.col("ahead") + size) / F.col("target")
    candidates = queues.select(
        "doc_id", "source", "size", "epoch", finish_time.alias("finish")
    )
    schedule = with_exclusive_cumsum(
        candidates, "start", size, [], ["finish", "doc_id", "epoch"]
    )
    return MixPlan(documents, schedule.filter(F.col("start") + size <= size_limit))


def _all_sources_window() -> Window:
    """Return a single-partition window for a table with one row per source."""
    return Window.partitionBy(F.lit(0))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` by weighted water-filling.

    Sources are exhausted in order of supply per unit weight. Assuming any prefix of them is
    exhausted gives a lower bound on the water level, and the largest bound is the actual level.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    weight = F.col("weight").cast("double")
    supply = F.when(weight.isNotNull(), F.col("source_size") * max_epochs).otherwise(0)
    exhaustion_window = _all_sources_window().orderBy(
        (supply / weight).asc_nulls_first(), "source"
    )
    exhausted_supply = F.sum(supply).over(exhaustion_window) - supply
    remaining_weight = (
        F.sum(weight).over(_all_sources_window())
        - F.sum(weight).over(exhaustion_window)
        + weight
    )
    level = (
        budget * F.sum("source_size").over(_all_sources_window()) - exhausted_supply
    ) / remaining_weight
    levels = left_join_null_safe(sources, positive_weights, ["source"]).withColumn(
        "level", level
    )
    target = F.least(
        supply.cast("double"), F.max("level").over(_all_sources_window()) * weight
    )
    return levels.select("source", "source_size", target.alias("target"))


def _count_words(texts: pa.Array) -> pa.RecordBatch:
    return pa.record_batch({"size": TextBatch(texts).word_counts})
