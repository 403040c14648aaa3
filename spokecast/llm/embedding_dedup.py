"""Embedding near-duplicate detection using one HNSW index per shard.

Comparable vectors are hash-partitioned into shards of bounded size. Each index stays in the task that
builds it: vectors from other shards are sent there as queries, so each pair of shards in a group is compared
once. A dense cluster of near duplicates is indexed as a single node, and its links are counted in blocks.
The beam width grows until a recall audit against brute force passes. Links are verified in double precision,
and tasks emit only link counts and star edges to component roots, never the individual pairs.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokecast.llm.components import connected_components, find_component_roots
from spokecast.llm.crowds import (
    ANGLE_MARGIN,
    LinkBlock,
    DenseCluster,
    safe_arccos,
    find_dense_clusters,
    iter_link_blocks,
)
from spokecast.llm.hnsw import Graph, paired_dot_products
from spokecast.llm.runtime import cast_to_long, flatten_list_array, run_start_mask
from spokecast.session import distribute_library, stored

_QUERIES_PER_STEP = 256
_GROUP_KEYS = ["label", "dimensions"]
_GRAPH_KEYS = ["group", "host", "turn"]
_SEARCH_RESULT_SCHEMA = "node long, links long, root long, recall double"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the near-duplicate search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        shard_rows: Approximate maximum number of distinct vectors per shard.
        shard_bytes: Approximate memory limit per shard in double precision; longer vectors get smaller shards.
        visits: Maximum number of other shards that query an index in one task. Beyond that, additional
            tasks rebuild the index.
        degree: Number of graph edges created when a vector is inserted.
        build_beam: Beam width used to build the index.
        beam: Initial beam width for searches.
        min_recall: Minimum recall required by the audit; the beam width doubles until it is reached.
        audit_queries: Number of audit queries of each kind, real and synthetic.
    """

    threshold: float = 0.98
    shard_rows: int = 65_536
    shard_bytes: int = 96 * 2**20
    visits: int = 32
    degree: int = 12
    build_beam: int = 32
    beam: int = 16
    min_recall: float = 0.99
    audit_queries: int = 128


@dataclass(frozen=True)
class Shard:
    """Distinct unit-length ``vectors`` with their ids and duplicate counts (``copies``).

    An indexed shard also holds the HNSW ``layers``. The graph nodes are the dense clusters (``crowds``)
    followed by the unclustered vectors.
    """

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    layers: Sequence[np.ndarray] = ()
    crowds: Sequence[DenseCluster] = ()

    def indexed(self, search: SearchConfig) -> "Shard":
        """Return a copy with dense clusters and the HNSW graph built. The vectors must be in random order."""
        clustered = replace(
            self,
            crowds=find_dense_clusters(self.vectors, 2 * safe_arccos(search.threshold)),
        )
        return replace(
            clustered,
            layers=Graph.build(
                clustered.points, search.degree, search.build_beam
            ).layers,
        )

    @cached_property
    def nodes(self) -> np.ndarray:
        """The graph node of each vector."""
        nodes = np.full(len(self.ids), -1)
        for node, cluster in enumerate(self.crowds):
            nodes[cluster.members] = node
        return np.where(nodes < 0, len(self.crowds) + np.cumsum(nodes < 0) - 1, nodes)

    @cached_property
    def loose(self) -> np.ndarray:
        """The indices of the vectors that belong to no dense cluster."""
        return np.flatnonzero(self.nodes >= len(self.crowds))

    @cached_property
    def points(self) -> np.ndarray:
        """The representative vector of each graph node."""
        centres = [cluster.centre for cluster in self.crowds]
        return (
            np.vstack([*centres, self.vectors[self.loose]]) if centres else self.vectors
        )

    @cached_property
    def graph(self) -> Graph:
        """The HNSW graph over this shard's nodes."""
        return Graph(self.points.astype(np.float32), list(self.layers))

    def least_cosines(self, cosine: float) -> np.ndarray:
        """Return, per node, the minimum query-to-node similarity needed to reach ``cosine`` with one of its vectors."""
        radii = np.array([cluster.radii[-1] for cluster in self.crowds])
        cluster_bounds = np.cos(
            np.minimum(safe_arccos(cosine) + radii + ANGLE_MARGIN, np.pi)
        )
        return np.concatenate([cluster_bounds, np.full(len(self.loose), cosine)])


class LinkStats:
    """Per-vector link counts, weighted by ``copies``, and component roots (the smallest index in each component)."""

    def __init__(self, copies: np.ndarray):
        self.copies = copies
        self.links = np.zeros(len(copies), np.int64)
        self.roots = np.arange(len(copies))

    def add_pairs(self, left: np.ndarray, right: np.ndarray) -> None:
        """Count each linked pair at both endpoints and merge their components."""
        np.add.at(self.links, left, self.copies[right])
        np.add.at(self.links, right, self.copies[left])
        self._unite(left, right)

    def add_block(self, block: LinkBlock, mirrored: bool) -> None:
        """Count a block's links. A ``mirrored`` block is part of a cluster's self-join, which has every pair twice."""
        left, right, link_mask = block
        if link_mask is None:
            self.links[left] += self.copies[right].sum() - self.copies[left] * np.isin(
                left, right
            )
            if not mirrored:
                self.links[right] += self.copies[left].sum()
            self._unite(
                np.concatenate([left, right]), np.full(len(left) + len(right), right[0])
            )
            return
        if mirrored:
            link_mask = link_mask & (left[:, None] != right)
        else:
            self.links[right] += np.einsum("i,ij->j", self.copies[left], link_mask)
        self.links[left] += np.einsum("ij,j->i", link_mask, self.copies[right])
        # Merging along one link per vector connects nearly all components, leaving few cross-component links.
        while (
            link_mask := link_mask & (self.roots[left, None] != self.roots[right])
        ).any():
            rows = link_mask.any(axis=1)
            columns = link_mask.any(axis=0)
            self._unite(left[rows], right[link_mask.argmax(axis=1)[rows]])
            self._unite(left[link_mask.argmax(axis=0)[columns]], right[columns])

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        left, right = self.roots[left], self.roots[right]
        if (roots_differ := left != right).any():
            self.roots = find_component_roots(
                len(self.roots), left[roots_differ], right[roots_differ]
            )[self.roots]


def find_embedding_duplicates(
    embeddings: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Link vectors that share a ``label`` and have a cosine similarity of at least the threshold.

    A vector is never linked if its label is null, or if it is null, empty, all zeros, or contains a null or
    non-finite value. Vectors with different dimensions are never linked. Identical vectors are indexed once
    and linked to each other. Duplicate rows count as separate vectors; rows with a null id are dropped.
    Other columns are ignored, and empty input returns no rows.

    Args:
        embeddings: DataFrame with ``vec_id``, ``embedding`` and ``label`` columns.
        search: Similarity threshold and index settings.

    Returns:
        One row per vector with ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its connected
        component), ``kept`` and ``audited_recall``. The last is the lowest recall measured in the vector's own
        shard and in any shard pair where it has links, or null for a vector that cannot be linked.
    """
    if not 0 < search.threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    distribute_library(embeddings.sparkSession)
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = F.coalesce(
        F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0),
        F.lit(False),
    )
    input_df = embeddings.select(cast_to_long("vec_id"), "label", vector).dropna(
        subset="vec_id"
    )

    grouped = input_df.filter(is_valid).groupBy("label", "embedding")
    distinct_df = stored(
        grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "vectors",
    )
    links_df = stored(_search_all_shards(distinct_df, search), "vector-links")
    components_df = connected_components(
        links_df.select("node", F.array("root").alias("neighbours"))
    )
    stats_df = links_df.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("recall").alias("audited_recall")
    )
    node_results_df = stored(
        stats_df.join(components_df, "node", "left"), "vector-links"
    )

    joined_df = (
        input_df.filter(is_valid)
        .join(distinct_df, ["label", "embedding"])
        .join(node_results_df, "node")
    )
    result_df = joined_df.select(
        "vec_id",
        (F.col("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
        "audited_recall",
    ).union(
        input_df.filter(~is_valid).select("vec_id", F.lit(0), "vec_id", F.lit(None))
    )
    is_kept = (F.col("vec_id") == F.col("component_id")).alias("kept")
    return result_df.select(
        "vec_id", "n_links", "component_id", is_kept, "audited_recall"
    )


def find_links(
    shard: Shard,
    queries: np.ndarray,
    threshold: float,
    beam: int,
    query_nodes: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct (query index, node) pairs, each a verified link or a dense cluster that may contain links.

    If the queries belong to the shard, ``query_nodes`` gives their own nodes, which also seed the search.
    """
    # Two vectors linked to the same third vector are at most twice the threshold angle apart.
    search_bounds = shard.least_cosines(2 * threshold**2 - 1) - 1e-4
    link_bounds = shard.least_cosines(threshold)
    for start in range(0, len(queries), _QUERIES_PER_STEP):
        batch = queries[start : start + _QUERIES_PER_STEP]
        nodes, scores = shard.graph.search(batch, beam)
        in_range = scores >= search_bounds[nodes]
        query_idx = np.nonzero(in_range)[0]
        seeds = nodes[in_range]
        if query_nodes is not None:
            query_idx = np.concatenate([query_idx, np.arange(len(batch))])
            seeds = np.concatenate([seeds, query_nodes[start : start + len(batch)]])
        for query_idx, nodes in shard.graph.spread(
            batch, query_idx, seeds, search_bounds
        ):
            is_linked = (
                paired_dot_products(batch, query_idx, shard.points, nodes)
                >= link_bounds[nodes]
            )
            yield query_idx[is_linked] + start, nodes[is_linked]


def count_links(index: Shard, queries: Shard, threshold: float, beam: int) -> LinkStats:
    """Count the links between two shards, or within one if ``index`` and ``queries`` are the same object.

    For two shards, the result lists the indexed vectors first, followed by the queries.
    """
    is_self_join = index is queries
    query_offset = 0 if is_self_join else len(index.ids)
    stats = LinkStats(np.concatenate([index.copies[:query_offset], queries.copies]))
    cluster_hits = defaultdict(list)
    for query_idx, nodes in find_links(
        index, queries.vectors, threshold, beam, index.nodes if is_self_join else None
    ):
        if is_self_join:
            query_idx, nodes = (
                query_idx[is_earlier := nodes < index.nodes[query_idx]],
                nodes[is_earlier],
            )
        is_singleton = nodes >= len(index.crowds)
        stats.add_pairs(
            query_idx[is_singleton] + query_offset,
            index.loose[nodes[is_singleton] - len(index.crowds)],
        )
        for node in np.unique(nodes[~is_singleton]):
            cluster_hits[node].append(query_idx[nodes == node])
    for node, query_idx in cluster_hits.items():
        for block in iter_link_blocks(
            index.crowds[node],
            index.vectors,
            queries.vectors,
            np.concatenate(query_idx),
            threshold,
        ):
            stats.add_block(
                block._replace(asking=block.asking + query_offset), mirrored=False
            )
    for cluster in index.crowds if is_self_join else ():
        for block in iter_link_blocks(
            cluster, index.vectors, index.vectors, cluster.members, threshold
        ):
            stats.add_block(block, mirrored=True)
    return stats


def calibrate_beam_width(
    shard: Shard, queries: np.ndarray, search: SearchConfig
) -> tuple[int, float]:
    """Double the beam width until recall against brute force is sufficient; return the width and its recall.

    Real queries may have no links to miss, so synthetic queries are also generated just inside the threshold
    of indexed vectors. Recall is averaged over the queries that have links, separately for each set. Dense
    clusters are easy to find, so if there are any, a third set is generated near unclustered vectors only.
    """
    rng = np.random.default_rng(0)
    query_sets = [queries[rng.permutation(len(queries))[: search.audit_queries]]]
    pools = [np.arange(len(shard.ids))]
    if shard.crowds and len(shard.loose):
        pools.append(shard.loose)
    for pool in pools:
        anchors = shard.vectors[
            pool[rng.integers(len(pool), size=search.audit_queries)]
        ]
        noise = _l2_normalise(rng.normal(size=anchors.shape))
        query_sets.append(
            _l2_normalise(anchors + 0.99 * np.sqrt(1 - search.threshold**2) * noise)
        )
    expected = [
        np.einsum("ij,j->i", sample @ shard.vectors.T >= search.threshold, shard.copies)
        for sample in query_sets
    ]

    def measure_recall(beam: int, sample: np.ndarray, true_links: np.ndarray) -> float:
        query_shard = Shard(
            np.arange(len(sample)), np.ones(len(sample), np.int64), sample
        )
        found = count_links(shard, query_shard, search.threshold, beam).links[
            len(shard.ids) :
        ]
        return (
            min(np.mean(found[true_links > 0] / true_links[true_links > 0]), 1.0)
            if true_links.any()
            else 1.0
        )

    beam = search.beam
    while (
        recall := min(map(partial(measure_recall, beam), query_sets, expected))
    ) < search.min_recall and beam < len(shard.points):
        beam *= 2
    return beam, float(recall)


def replicate_to_shard_tasks(sharded_df: DataFrame, visits: int) -> DataFrame:
    """Replicate each row to the tasks that need it, given its ``shard`` number and the ``shards`` count.

    A task is keyed by ``host`` (the shard it indexes) and ``turn`` (which batch of query shards it handles).
    ``visit`` 0 is the host itself, and visit n is the shard n positions later in a ring. Each host is queried
    by the next half of the ring, which balances the load and compares each pair of shards exactly once.
    """
    # In an even-sized ring, either of two opposite shards could be the host; the higher-numbered one queries.
    num_turns_sql = (
        f"greatest(ceil(((shards - IF(2 * shard < shards, 0, 1)) div 2) / {visits}), 1)"
    )
    num_hosts_sql = "(shards - IF(2 * shard < shards, 1, 0)) div 2"
    # Values of stop <= 0 stand for the tasks that index the row's own shard, one per turn.
    exploded_df = sharded_df.withColumn(
        "stop", F.expr(f"explode(sequence(1 - {num_turns_sql}, {num_hosts_sql}))")
    )
    task_columns = {
        "host": F.expr("pmod(shard - greatest(stop, 0), shards)"),
        "turn": F.expr(f"IF(stop > 0, (stop - 1) div {visits}, -stop)"),
        "visit": F.expr("greatest(stop, 0)"),
    }
    return exploded_df.withColumns(task_columns).drop("stop")


def _search_all_shards(distinct_df: DataFrame, search: SearchConfig) -> DataFrame:
    vectors_df = distinct_df.withColumn("dimensions", F.size("embedding"))
    rows_per_shard = F.least(
        F.lit(search.shard_rows), F.ceil(search.shard_bytes / (8 * F.col("dimensions")))
    )
    shard_counts_df = vectors_df.groupBy(_GROUP_KEYS).agg(
        F.ceil(F.count("*") / rows_per_shard).alias("shards")
    )
    groups_df = stored(
        shard_counts_df.withColumn("group", F.monotonically_increasing_id()),
        "shard-counts",
    )
    sharded_df = vectors_df.join(groups_df, _GROUP_KEYS).withColumn(
        "shard", F.pmod(F.xxhash64("node"), "shards")
    )
    replicated_df = replicate_to_shard_tasks(sharded_df, search.visits).select(
        *_GRAPH_KEYS, "visit", "node", "copies", "embedding"
    )
    sorted_df = replicated_df.repartition(*_GRAPH_KEYS).sortWithinPartitions(
        *_GRAPH_KEYS, "visit", F.xxhash64("node")
    )
    return sorted_df.mapInArrow(
        partial(_search_shards, search=search), _SEARCH_RESULT_SCHEMA
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _search_shards(
    batches: Iterator[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Index each host shard and search it with its query shards, holding one query shard in memory at a time."""
    for (_, _, turn), task_batches in groupby(
        _iter_shard_batches(batches), itemgetter(0)
    ):
        index = None
        for visit, shard_batches in groupby(task_batches, itemgetter(1)):
            # With very small shards, hash partitioning may leave the host shard empty.
            if visit and index is None:
                break
            table = pa.Table.from_batches([batch for *_, batch in shard_batches])
            vectors = _l2_normalise(
                flatten_list_array(table["embedding"])[0].reshape(table.num_rows, -1)
            )
            shard = Shard(table["node"].to_numpy(), table["copies"].to_numpy(), vectors)
            if not visit:
                shard = index = shard.indexed(search)
            if visit or not turn:
                yield _search_shard_pair(index, shard, search)


def _iter_shard_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], int, pa.RecordBatch]]:
    for batch in batches:
        keys = [batch[column].to_numpy() for column in (*_GRAPH_KEYS, "visit")]
        starts = np.flatnonzero(run_start_mask(*keys)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            *graph_key, visit = (key[start] for key in keys)
            yield graph_key, visit, batch.slice(start, end - start)


def _search_shard_pair(
    index: Shard, queries: Shard, search: SearchConfig
) -> pa.RecordBatch:
    """Return per-vector link counts and local component roots for a pair of shards, with the audited recall."""
    beam, recall = calibrate_beam_width(index, queries.vectors, search)
    stats = count_links(index, queries, search.threshold, beam)
    ids = index.ids if index is queries else np.concatenate([index.ids, queries.ids])
    result = pa.record_batch(
        {
            "node": ids,
            "links": stats.links,
            "root": ids[stats.roots],
            "recall": np.full(len(ids), recall),
        }
    )
    return result if index is queries else result.filter(stats.links > 0)
