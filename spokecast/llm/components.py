"""Distributed connected components for graphs too large to fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokecast.llm.runtime import flatten_list_array
from spokecast.session import distribute_library, stored

_MAX_PENDING_EDGES = 2**20


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run union-find on nodes ``0 .. num_nodes - 1`` and return the smallest node in each node's component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def connected_components(adjacency_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node reachable from it.

    ``adjacency_df`` has a ``node`` column and a ``neighbours`` array; a node may appear in multiple rows.
    Per-partition union-find alternates with the large-star step of Kiveris et al. (2014) until the graph
    is a star forest. Each task emits at most one edge per node, so high-degree nodes do not cause skew.
    """
    distribute_library(adjacency_df.sparkSession)
    while True:
        shuffled_df = (
            _contract_partitions(adjacency_df)
            .repartition("node")
            .select("node", F.array("component").alias("neighbours"))
        )
        edges_df = stored(_contract_partitions(shuffled_df), "components")
        if _is_star_forest(edges_df):
            return edges_df
        adjacency_df = _large_star(edges_df)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its target node."""
    min_neighbour_df = (
        edges_df.groupBy("node").agg(F.min("component")).toDF("component", "lowest")
    )
    # Materialize the aggregate so that Spark can split the skewed join partition of a very large star.
    joined_df = edges_df.join(
        stored(min_neighbour_df, "components"), "component", "left"
    )
    return joined_df.select(
        "node", F.array(F.coalesce("lowest", "component")).alias("neighbours")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node that points to a smaller node has no other edges."""
    endpoints_df = edges_df.select("node", F.lit(1).alias("points")).union(
        edges_df.select("component", F.lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees_df.filter("points = 1 AND links > 1").count() == 0


def _contract_partitions(adjacency_df: DataFrame) -> DataFrame:
    return adjacency_df.select("node", "neighbours").mapInArrow(
        _contract_partition, "node long, component long"
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.empty((2, 0), np.int64)]
    num_pending = 0
    for batch in batches:
        neighbours, counts = flatten_list_array(batch["neighbours"])
        edges.append(
            np.stack([np.repeat(batch["node"].to_numpy(), counts), neighbours])
        )
        num_pending += len(neighbours)
        if num_pending > max(_MAX_PENDING_EDGES, edges[0].shape[1]):
            edges = [_to_star_edges(np.hstack(edges))]
            num_pending = 0
    yield pa.record_batch(list(_to_star_edges(np.hstack(edges))), ["node", "component"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
    return np.stack([nodes, roots])[:, nodes != roots]
