"""Distributed connected components for graphs of any size.

Each task first merges the components of its local edges, like a combiner. The remaining graph is
reduced by the alternating large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), which take a logarithmic number of iterations even on a long chain.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseatlas.operators.joins import with_group_totals
from caseatlas.session import ScratchSpace, materialize

# Limit the Arrow batches of edges that a task merges at a time to bound its memory usage.
_MAX_BUFFERED_BATCHES = 100


@dataclass(frozen=True)
class Components:
    """Connected components, stored as ``links`` from each ``node`` to its root, ``parent``.

    The root is the minimum node of a component and has no row of its own.
    """

    links: DataFrame

    def label(
        self, df: DataFrame, key: str, output_col: str = "component"
    ) -> DataFrame:
        """Add ``output_col`` with the root of the component that contains each row's ``key``."""
        joined = df.join(self.links.toDF(key, "_lowest"), key, "left")
        return joined.withColumn(output_col, F.coalesce("_lowest", key)).drop("_lowest")


def find_components(
    edge_list: DataFrame, links_per_task: int = 1_000_000
) -> Components:
    """Find the connected components of an undirected graph given as two non-null node columns.

    A higher ``links_per_task`` merges more edges locally, so fewer iterations are needed. Only the
    result is retained in the shared directory.
    """
    with ScratchSpace(edge_list.sparkSession) as scratch:
        edges = scratch.materialize(_orient_edges(edge_list))
        num_partitions = edges.count() // links_per_task + 1
        edges = scratch.materialize(
            _merge_local_components(edges.coalesce(num_partitions))
        )
        while not _is_star_forest(edges):
            edges = scratch.materialize(_small_star(_large_star(edges)))
        return Components(materialize(edges))


def _orient_edges(edge_list: DataFrame) -> DataFrame:
    """Orient edges from ``node`` to a smaller ``parent``, dropping self-loops and duplicates."""
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    return edges.filter(F.col("node") != F.col("parent")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def build_edge(src: str, dst: str) -> Column:
        return F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))

    return edges.select(
        F.inline(F.array(build_edge("node", "parent"), build_edge("parent", "node")))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrize_edges(edges)
    edges_with_min = with_group_totals(
        symmetric_edges, ["node"], "neighbour", lowest=(F.min, "neighbour")
    )
    larger_neighbours = edges_with_min.filter(F.col("neighbour") > F.col("node"))
    return _orient_edges(
        larger_neighbours.select("neighbour", F.least("node", "lowest").alias("lowest"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = with_group_totals(
        edges, ["node"], "parent", lowest=(F.min, "parent")
    )
    src = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _orient_edges(edges_with_min.select(src.alias("other"), "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is smaller than all its neighbours or has exactly one neighbour."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = edges_by_node.agg(
        F.min("neighbour").alias("lowest"), F.count("*").alias("neighbours")
    )
    return node_stats.filter(
        (F.col("lowest") < F.col("node")) & (F.col("neighbours") > 1)
    ).isEmpty()


def _merge_local_components(edges: DataFrame) -> DataFrame:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the minimum node of each node's component, using union-find with path compression."""
        root = np.arange(num_nodes)
        while (root[left] != root[right]).any():
            endpoint_roots = root[left], root[right]
            np.minimum.at(
                root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (root != root[root]).any():
                root = root[root]
        return root

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered_batches := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            edge_table = pa.Table.from_batches(buffered_batches)
            nodes = pc.unique(
                pa.chunked_array(
                    edge_table["node"].chunks + edge_table["parent"].chunks
                )
            ).sort()
            endpoint_indices = (
                pc.index_in(column, nodes).to_numpy() for column in edge_table.columns
            )
            roots = nodes.take(find_roots(len(nodes), *endpoint_indices))
            star_edges = pa.table({"node": nodes, "parent": roots})
            yield from star_edges.filter(pc.not_equal(nodes, roots)).to_batches()

    return edges.mapInArrow(merge_partition, edges.schema)
