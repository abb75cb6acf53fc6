"""Exact Jaccard similarity self-join using recursive Voronoi partitioning.

Based on Jacox and Samet, "Metric Space Similarity Joins" (2008). A region that fits in one task is
partitioned further locally (see ``voronoi``). Larger regions are salted into slices and partitioned
by Spark. Each member carries its known connected component as ``group``, so recursion on a cluster
of near-duplicates stops once all are linked to a pivot, without enumerating its pairs. A region
that pivots cannot prune enough falls back to a tiled block nested-loop join, which is slower but
still exact and bounded per task.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseatlas.llm.frames import broadcast_if_small, salt_bucket
from caseatlas.llm.shingles import ShingleSimilarity
from caseatlas.llm.tasks import configure_session, unpack_arrays
from caseatlas.llm.voronoi import N_PIVOTS, SetSpace
from caseatlas.session import ScratchSpace

MAX_REGION_SHINGLES = 2_000_000
# Maximum number of documents a task processes at once, regardless of their length.
_MAX_REGION_DOCUMENTS = 1024
_MEMBER_COLUMNS = ["doc_id", "group", "shingles"]


def find_links(
    members: DataFrame,
    similarity: ShingleSimilarity,
    scratch: ScratchSpace,
    capacity: int = MAX_REGION_SHINGLES,
) -> DataFrame:
    """Return id pairs with the same connected components as each ``region``'s similarity graph.

    ``members`` must have ``region``, ``doc_id``, ``shingles``, ``n_shingles`` and ``commonness``.
    Each task holds about ``capacity`` shingles. The result is valid while ``scratch`` is open.
    """
    configure_session(members.sparkSession)
    load = F.greatest(F.col("n_shingles") / capacity, F.lit(1 / _MAX_REGION_DOCUMENTS))
    members = members.withColumns({"group": F.col("doc_id"), "load": load})
    links = []
    for depth in count():
        members = scratch.materialize(members)
        region_sizes = members.groupBy("region").agg(
            F.ceil(F.sum("load")).alias("slices"), F.count("*").alias("population")
        )
        large_regions = scratch.materialize(region_sizes.filter("slices > 1"))
        with_sizes = members.join(broadcast_if_small(large_regions), "region", "left")
        links.append(
            _find_local_links(
                with_sizes.filter("slices IS NULL"), ["region"], similarity
            )
        )
        if large_regions.isEmpty():
            break

        partitioned = scratch.materialize(
            _partition_by_pivots(with_sizes.filter("slices > 1"), similarity, depth)
        )
        links.append(partitioned.select("doc_id", F.explode("met").alias("other")))
        unresolved_cells = scratch.materialize(_find_unresolved_cells(partitioned))
        if unresolved_cells.isEmpty():
            break

        unresolved_members = partitioned.join(
            broadcast_if_small(unresolved_cells), "region"
        )
        tiles = _assign_tiles(unresolved_members.filter("NOT thinned"), scratch)
        links.append(_find_local_links(tiles, ["region", "row", "column"], similarity))
        cell = F.explode(F.array_intersect("cells", "open_cells"))
        children = unresolved_members.filter("thinned").withColumn("cell", cell)
        children = children.withColumn("region", F.xxhash64("region", "cell"))
        members = children.select(members.columns)
    return reduce(lambda acc, df: acc.union(df), links)


def _find_local_links(
    members: DataFrame, keys: list[str], similarity: ShingleSimilarity
) -> DataFrame:
    def find_components(rows: pa.Table) -> pa.Table:
        space = _build_set_space(rows, similarity)
        space.connect()
        return pa.table(
            {"doc_id": rows["doc_id"], "other": rows["doc_id"].take(space.labels)}
        )

    regions = members.select(*keys, *_MEMBER_COLUMNS).groupBy(*keys)
    return regions.applyInArrow(find_components, "doc_id long, other long")


def _build_set_space(rows: pa.Table, similarity: ShingleSimilarity) -> SetSpace:
    return SetSpace(
        unpack_arrays(rows["shingles"], np.uint64), rows["group"].to_numpy(), similarity
    )


def _partition_by_pivots(
    members: DataFrame, similarity: ShingleSimilarity, depth: int
) -> DataFrame:
    """Add each member's Voronoi ``cells`` and the ids of the pivots it is connected to (``met``)."""

    def assign_cells(rows: pa.Table, pivot_rows: pa.Table) -> pa.Table:
        pivots = pa.Table.from_struct_array(pivot_rows["pivots"][0].values)
        combined = pa.concat_tables(
            [pivots, rows.select(_MEMBER_COLUMNS).cast(pivots.schema)]
        )
        space = _build_set_space(combined, similarity)
        n_pivots = len(pivots)
        cells = space.divide(np.arange(n_pivots), np.arange(len(combined)))[
            :, n_pivots:
        ]
        pivot_ids = pivots["doc_id"].to_numpy()
        labels = space.labels[n_pivots:]
        cells &= ~np.isin(rows["doc_id"].to_numpy(), pivot_ids)
        connected_pivots = [
            pivot_ids[space.labels[:n_pivots] == label] for label in labels
        ]
        list_type = pa.list_(pa.int64())
        updated_columns = {
            "group": combined["group"].take(labels),
            "cells": pa.array(
                [np.flatnonzero(cell_mask) for cell_mask in cells.T], list_type
            ),
            "met": pa.array(connected_pivots, list_type),
        }
        return pa.table(
            dict(zip(rows.column_names, rows.columns, strict=True)) | updated_columns
        )

    salted = members.withColumn("slice", salt_bucket("doc_id", F.col("slices")))
    schema = f"{salted.schema.toDDL()}, cells array<long>, met array<long>"
    pivots = _select_pivots(members, depth).groupBy("pivot_region", "pivot_slice")
    return (
        salted.groupBy("region", "slice")
        .cogroup(pivots)
        .applyInArrow(assign_cells, schema)
    )


def _select_pivots(members: DataFrame, depth: int) -> DataFrame:
    """Select each region's top member by ``commonness`` plus a hash sample, replicated per slice."""
    sample_hash = F.xxhash64("doc_id", F.lit(depth))
    member = F.struct(*_MEMBER_COLUMNS).alias("member")
    buckets = members.groupBy(
        "region", "slices", F.pmod(sample_hash, F.lit(N_PIVOTS)).alias("lot")
    ).agg(
        F.min(F.struct(sample_hash, member)).alias("drawn"),
        F.max(F.struct("commonness", member)).alias("typical"),
    )
    sampled = F.sort_array(F.collect_list("drawn.member"))
    pivots = F.array_prepend(sampled, F.max("typical")["member"]).alias("pivots")
    slice_id = F.explode(F.sequence(F.lit(0), F.col("slices").cast("int") - 1))
    region_pivots = buckets.groupBy("region", "slices").agg(pivots)
    return region_pivots.select(
        F.col("region").alias("pivot_region"), slice_id.alias("pivot_slice"), "pivots"
    )


def _find_unresolved_cells(partitioned: DataFrame) -> DataFrame:
    """Return each region's cells with multiple groups, and whether they halve its candidate pairs."""
    cells = partitioned.select(
        "region", "population", "group", F.explode("cells").alias("cell")
    )
    cell_stats = cells.groupBy("region", "population", "cell").agg(
        F.count("*").alias("size"), (F.min("group") != F.max("group")).alias("open")
    )
    pairs_halved = 2 * F.sum(F.col("size") ** 2) <= F.col("population") ** 2
    regions = cell_stats.filter("open").groupBy("region", "population")
    return regions.agg(
        F.collect_list("cell").alias("open_cells"), pairs_halved.alias("thinned")
    ).drop("population")


def _assign_tiles(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Hash each region into blocks of half a task's capacity, paired as ``row`` and ``column``.

    The last blocks are reserved for the largest group and are not paired with each other.
    """

    def count_blocks(load: Column) -> Column:
        return F.greatest(F.ceil(2 * load), F.lit(1)).cast("int")

    group_loads = members.groupBy("region", "group").agg(F.sum("load").alias("load"))
    layouts = group_loads.groupBy("region").agg(
        F.max_by("group", "load").alias("largest"),
        count_blocks(F.sum("load") - F.max("load")).alias("loose"),
        count_blocks(F.max("load")).alias("settled"),
    )
    with_layout = members.join(
        broadcast_if_small(scratch.materialize(layouts)), "region"
    )
    n_blocks_other = F.col("loose")
    n_blocks_largest = F.col("settled")
    in_other_group = F.col("group") != F.col("largest")
    block_id = F.when(in_other_group, salt_bucket("doc_id", n_blocks_other)).otherwise(
        n_blocks_other + salt_bucket("doc_id", n_blocks_largest)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_other_group, n_blocks_other + n_blocks_largest).otherwise(
            n_blocks_other
        )
        - 1,
    )
    paired = with_layout.withColumn(
        "partner", F.explode(F.array_remove(partner_blocks, block_id))
    )
    tile_columns = {
        "row": F.least(block_id, "partner"),
        "column": F.greatest(block_id, "partner"),
    }
    return paired.withColumns(tile_columns)
