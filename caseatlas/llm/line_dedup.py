"""Deduplicate lines across documents, using an index that supports inserts and deletes.

The index has three tables. ``holders`` maps line keys to the documents that contain them.
``counts`` stores each key's exact document frequency and the document that keeps the line.
``filters`` stores one cuckoo filter per shard, containing the currently repeated keys. A key is
inserted into or deleted from its filter when its count crosses the threshold, so an absent key is
never deleted. Lookups probe the filter first, and only its few hits are verified against ``counts``.

Texts are never modified in place. After a document is deleted, lines that were dropped because of
it are restored the next time the other documents are cleaned.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseatlas.llm.arrays import lengths_to_run_ids, concat_ranges
from caseatlas.llm.cuckoo import CuckooFilter, FilterFullError
from caseatlas.llm.frames import (
    left_join_null_safe,
    broadcast_if_small,
    salt_bucket,
    unique_column_name,
    text_or_empty,
)
from caseatlas.llm.tasks import map_documents, configure_session
from caseatlas.llm.texts import TextBatch
from caseatlas.locations import Location
from caseatlas.session import ScratchSpace, materialize, shuffle_partitions

# A key is stored as its 128-bit hash.
_KEY_COLUMNS = ["high", "low"]
_TABLES = ("holders", "counts", "filters")


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for treating a line as repeated.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key is repeated if
    it has at least ``min_chars`` code points and occurs in at least ``min_documents`` documents.
    """

    min_chars: int = 20
    min_documents: int = 3


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of the repeated lines in a changing corpus. Updates return a new index."""

    rule: LineDedupConfig
    shards: int
    holders: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        rule: LineDedupConfig = LineDedupConfig(),
        shards: int | None = None,
    ) -> LineIndex:
        """Create an empty index. Each task holds one shard; ``shards`` defaults to the number of
        shuffle partitions."""

        def create_empty_table(**column_types: str) -> DataFrame:
            columns = (
                F.lit(None).cast(data_type).alias(name)
                for name, data_type in column_types.items()
            )
            return spark.range(1).select(*columns).limit(0)

        return cls(
            rule,
            shards or shuffle_partitions(spark),
            holders=create_empty_table(high="long", low="long", doc_id="long"),
            counts=create_empty_table(
                high="long", low="long", n_documents="long", keeper="long"
            ),
            filters=create_empty_table(shard="int", content="binary"),
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LineIndex:
        settings = (Location(spark, path) / "index.json").read_json()
        tables = {name: spark.read.parquet(f"{path}/{name}") for name in _TABLES}
        return cls(LineDedupConfig(**settings["rule"]), settings["shards"], **tables)

    def save(self, path: str) -> None:
        """Write the index to a new directory, which cannot be opened until the write completes."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        index_dir = Location(self.counts.sparkSession, path)
        (index_dir / "index.json").write_json(
            {"rule": asdict(self.rule), "shards": self.shards}
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents, ignoring any whose ``doc_id`` is null or already has indexed lines."""
        keys = (
            _extract_line_keys(docs, self.rule)
            .select(*_KEY_COLUMNS, "doc_id")
            .repartition("doc_id")
            .distinct()
        )
        new_postings = materialize(keys.join(self.holders, "doc_id", "left_anti"))
        existing_counts = self.counts.withColumn("before", F.col("n_documents"))
        increments = new_postings.select(*_KEY_COLUMNS, F.lit(1), "doc_id", F.lit(0))
        counts = (
            existing_counts.union(increments)
            .groupBy(*_KEY_COLUMNS)
            .agg(F.sum("n_documents"), F.max("keeper"), F.sum("before"))
            .toDF(*existing_counts.columns)
        )
        return self._updated(self.holders.unionByName(new_postings), counts)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Remove documents, matching only on ``doc_id``, as if they had never been inserted."""
        doc_ids = docs.select("doc_id").distinct()
        affected_keys = (
            self.holders.join(doc_ids, "doc_id", "left_semi")
            .select(*_KEY_COLUMNS)
            .distinct()
        )
        postings = materialize(self.holders.join(doc_ids, "doc_id", "left_anti"))
        # Aggregate before the join to avoid skew from lines that occur in many documents.
        remaining_counts = postings.groupBy(*_KEY_COLUMNS).agg(
            F.count("*").alias("left"), F.max("doc_id").alias("last")
        )
        updated_counts = affected_keys.join(
            remaining_counts, _KEY_COLUMNS, "left"
        ).fillna(0, ["left"])
        counts = self.counts.join(updated_counts, _KEY_COLUMNS, "left").select(
            *_KEY_COLUMNS,
            F.coalesce("left", "n_documents").alias("n_documents"),
            F.coalesce("last", "keeper").alias("keeper"),
            F.col("n_documents").alias("before"),
        )
        return self._updated(postings, counts)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drop each repeated line from ``text``, except in the highest ``doc_id`` that contains it.

        Adds ``n_lines``, counted before dropping, and ``n_dropped``. A null or empty text counts as
        one empty line and is returned as an empty string. Duplicate rows are cleaned identically,
        and rows with a null id keep their lines. Runtime is linear in text length. Other columns
        pass through, and empty input gives empty output.
        """
        with ScratchSpace(docs.sparkSession) as scratch:
            lines = scratch.materialize(_extract_line_keys(docs, self.rule))
            lines = lines.withColumn("slice", salt_bucket("doc_id"))
            repeated_keys = self._keepers(
                lines.select(*_KEY_COLUMNS, "slice").distinct()
            )
            duplicates = lines.join(repeated_keys, [*_KEY_COLUMNS, "slice"]).filter(
                "doc_id != keeper"
            )
            dropped_col = unique_column_name(docs, "dropped")
            lines_to_drop = materialize(
                duplicates.groupBy("doc_id").agg(
                    F.collect_set("line").alias(dropped_col)
                )
            )
        joined = left_join_null_safe(
            docs, broadcast_if_small(lines_to_drop, F.size(dropped_col) + 4), ["doc_id"]
        )
        return _remove_lines(joined, dropped_col)

    def _keepers(self, asked: DataFrame) -> DataFrame:
        """Look up the keys in ``asked`` and return the repeated ones, each with its ``keeper``."""
        by_shard = asked.withColumn("shard", salt_bucket("high", self.shards)).groupBy(
            "shard"
        )
        hits = by_shard.cogroup(self.filters.groupBy("shard")).applyInArrow(
            _probe_filter, asked.schema
        )
        return hits.join(
            self.counts.filter(F.col("n_documents") >= self.rule.min_documents),
            _KEY_COLUMNS,
        )

    def _updated(self, postings: DataFrame, counts: DataFrame) -> LineIndex:
        """Return an index with the new counts, updating filters for keys that crossed the threshold."""
        configure_session(counts.sparkSession)
        counts = materialize(counts)
        repeated = counts.select(
            salt_bucket("high", self.shards).alias("shard"),
            "low",
            (F.col("before") >= self.rule.min_documents).alias("was"),
            (F.col("n_documents") >= self.rule.min_documents).alias("now"),
        ).filter("was OR now")
        shards = repeated.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        filters = materialize(shards.applyInArrow(_update_filter, self.filters.schema))
        counts = counts.filter("n_documents > 0").drop("before")
        return replace(self, holders=postings, counts=counts, filters=filters)


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Index and clean a corpus in one call; see ``LineIndex.clean``. Empty input gives empty output."""
    return LineIndex.empty(docs.sparkSession, rule).insert(docs).clean(docs)


def _extract_line_keys(docs: DataFrame, rule: LineDedupConfig) -> DataFrame:
    """Return the key hash and line number of every line whose key meets ``rule.min_chars``."""
    docs_with_id = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    extract_keys = partial(_extract_block_line_keys, min_chars=rule.min_chars)
    return map_documents(
        docs_with_id, extract_keys, "high long, low long, doc_id long, line long"
    )


def _extract_block_line_keys(block: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    lines, line_counts = TextBatch(block["text"]).lines
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    is_long_enough = pc.utf8_length(keys).to_numpy() >= min_chars
    digests = map(
        xxhash.xxh3_128_digest,
        keys.filter(is_long_enough).cast(pa.binary()).to_pylist(),
    )
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    doc_ids = block["doc_id"].take(lengths_to_run_ids(line_counts)[is_long_enough])
    line_numbers = concat_ranges(np.zeros_like(line_counts), line_counts)[
        is_long_enough
    ]
    return pa.record_batch(
        {"high": high, "low": low, "doc_id": doc_ids, "line": line_numbers}
    )


def _load_filter(stored: pa.Table) -> CuckooFilter:
    if stored.num_rows:
        return CuckooFilter.from_bytes(stored["content"][0].as_py())
    return CuckooFilter.holding(np.zeros(0, np.uint64))


def _probe_filter(asked: pa.Table, stored: pa.Table) -> pa.Table:
    return asked.filter(
        _load_filter(stored).contains(asked["low"].to_numpy())
    ).drop_columns("shard")


def _update_filter(shard: tuple, repeated: pa.Table, stored: pa.Table) -> pa.Table:
    keys, was_repeated, is_repeated = (
        repeated[name].to_numpy() for name in ("low", "was", "now")
    )
    cuckoo_filter = _load_filter(stored)
    try:
        cuckoo_filter.delete(keys[was_repeated & ~is_repeated])
        cuckoo_filter.insert(keys[is_repeated & ~was_repeated])
    except FilterFullError:
        cuckoo_filter = CuckooFilter.holding(keys[is_repeated])
    return pa.table(
        {"shard": pa.array([shard[0]]), "content": [cuckoo_filter.to_bytes()]}
    )


def _remove_lines(docs: DataFrame, dropped_col: str) -> DataFrame:
    lines_col = unique_column_name(docs, "lines")
    line_numbers = F.sequence(F.lit(0).cast("long"), F.size(lines_col) - 1)
    kept_lines = F.transform(
        F.array_except(line_numbers, dropped_col), lambda index: F.col(lines_col)[index]
    )
    output_columns = {
        "text": F.coalesce(F.array_join(kept_lines, "\n"), text_or_empty()),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long"),
    }
    docs_with_lines = docs.withColumn(lines_col, F.split(text_or_empty(), "\n"))
    return docs_with_lines.withColumns(output_columns).drop(lines_col, dropped_col)
