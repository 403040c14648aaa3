"""Approximate nearest neighbour search on a global k-NN graph built by NN-descent (Dong, Charikar and Li, 2011).

The graph is a randomly initialised edge table. Each iteration joins every node's forward and reverse
neighbours to their vectors, compares those neighbours with each other (the local join), and keeps each
node's nearest candidates. Queries use beam search starting from their own node. Each greedy step joins
the beam to the graph and keeps the nearest nodes seen, until the beams converge.

Nodes are hash-partitioned into blocks of bounded size. During construction, a vector is shuffled once to each
block that needs it. A search visits far more nodes than it has queries, so it instead sends the queries to the
vector shards, along with lists of candidate ids. Every iteration and step is checkpointed to shared storage,
so losing an executor only reruns its own tasks.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import (
    Column,
    DataFrame,
    GroupedData,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F

from spokecast.llm import neighbour_lists
from spokecast.llm.neighbour_lists import RESPONSES_SCHEMA, BEAMS_SCHEMA, EDGES_SCHEMA
from spokecast.llm.runtime import cast_to_long
from spokecast.session import (
    new_scratch_path,
    clone_session,
    distribute_library,
    stored,
)
from spokecast.sources.files import delete_path

log = logging.getLogger(__name__)

# Iterations never reuse each other's shuffle files, so clean them up to free executor disk space.
_ITERATION_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Recall is measured once a step leaves at most this fraction of the beam entries unexpanded.
_BEAM_CONVERGENCE_THRESHOLD = 0.005
# Maximum number of vectors a task holds while computing distances to the queries.
_SHARD_ROWS = 65_536


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for graph construction and search.

    Attributes:
        degree: Neighbours kept per node. Its local join also includes up to this many reverse neighbours.
        offers: Candidates proposed to each member of a neighbourhood per iteration.
        settled_share: Construction stops once an iteration replaces at most this fraction of the edges.
        beam: Initial beam width per query.
        min_recall: Recall required on the audit queries; the beam width doubles until it is reached.
        audit_queries: Number of queries also answered by brute force to measure recall.
        block_rows: Maximum number of neighbourhoods, or expanded beam entries, that a task holds at a time.
        follows: Beam entries expanded per step, nearest first. The rest are deferred to later
            steps, so a wider beam takes more steps rather than larger ones.
    """

    degree: int = 24
    offers: int = 2
    settled_share: float = 0.1
    beam: int = 256
    min_recall: float = 0.95
    audit_queries: int = 256
    block_rows: int = 8192
    follows: int = 256


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph of ``size`` nodes, stored as a (``node``, ``vector``) table and a (``node``, ``links``) adjacency table."""

    vectors: DataFrame
    links: DataFrame
    size: int


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours of each query row by Euclidean distance, excluding itself.

    Rows are dropped if their id is null, or their vector is null, empty, all zeros or has a null or non-finite
    entry. Only vectors of the most common dimension are kept, preferring the largest on a tie. Identical vectors
    share one node and are searched once. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored, and input without queries returns no rows.

    Args:
        embeddings: ``vec_id`` and ``embedding``.
        is_query: Boolean expression that selects the query rows.
        k: Number of neighbours per query.
        descent: Graph construction and search parameters.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id``, double-precision ``distance``, and the search's
        ``audited_recall``. Ties are broken by the smaller ``vec_id``.
    """
    spark = embeddings.sparkSession
    distribute_library(spark)
    rows = _select_valid_vectors(embeddings, is_query)
    # Only a vector's k + 1 smallest ids can appear in a result. The rest are dropped map-side, before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    by_vector = (
        rows.withColumn("place", row_number)
        .filter(F.col("place") <= k + 1)
        .groupBy("vector")
    )
    checkpoint = _IterationCheckpoint(clone_session(spark, _ITERATION_CONF))
    nodes = checkpoint.replace(
        by_vector.agg(
            F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids")
        )
    )
    query_nodes = (
        rows.filter("is_query")
        .join(nodes, "vector")
        .select(F.col("vec_id").alias("query_id"), "node")
    )
    queries = stored(query_nodes, "queries")

    graph = build_graph(nodes.select("node", "vector"), descent)
    edges, recall = search_graph(
        graph, queries.select("node").distinct(), k + 1, descent
    )
    candidates = edges.join(nodes.selectExpr("node AS other", "ids"), "other")
    nearest = _top_k_per_node(
        candidates.select("node", "distance", F.explode("ids").alias("vec_id")),
        k + 1,
        "distance",
        "vec_id",
    )
    neighbours = queries.join(stored(nearest, "neighbours"), "node").filter(
        "vec_id != query_id"
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
        .alias("rank")
    )
    ranked = neighbours.select(
        "query_id", rank, "vec_id", "distance", F.lit(recall).alias("audited_recall")
    )
    return ranked.filter(F.col("rank") <= k)


def build_graph(
    vectors: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> NeighbourGraph:
    """Build the neighbour graph from a materialised table of distinct ``node`` and ``vector`` rows.

    Each node links to its nearest neighbours, its nearest reverse neighbours, and its successors in two
    random rings, which let the search escape clusters of near-duplicates.
    """
    num_nodes = vectors.count()
    checkpoint = _IterationCheckpoint(vectors.sparkSession)
    num_blocks = _block_count(vectors.sparkSession, num_nodes, descent)
    # Partition the nodes with two different salts so that the random edges within blocks connect all blocks.
    salted = vectors.withColumn("deal", F.explode(F.lit([0, 1]))).withColumn(
        "order", F.xxhash64("deal", "node")
    )
    initial_edges = (
        _repartition_by_block(salted, num_blocks, "order")
        .groupBy("block", "deal")
        .applyInArrow(
            lambda block: neighbour_lists.random_edges(
                math.ceil(descent.degree / 2), block
            ),
            f"{EDGES_SCHEMA}, in_ring boolean",
        )
    )
    initial_edges = stored(initial_edges, "neighbours")
    edges = initial_edges.drop("in_ring")
    should_continue = True
    while should_continue:
        edges, num_new_edges = checkpoint.replace_counted(
            _nn_descent_step(edges, vectors, num_blocks, descent), F.count_if("fresh")
        )
        log.info(
            "A round of NN-descent found %d edges for %d nodes",
            num_new_edges,
            num_nodes,
        )
        should_continue = (
            num_new_edges > descent.settled_share * descent.degree * num_nodes
        )
    incoming = _top_k_per_node(
        _reverse_edges(edges), descent.degree, "distance", "other"
    )
    search_edges = edges.union(incoming).union(
        initial_edges.filter("in_ring").drop("in_ring")
    )
    links = checkpoint.replace(
        search_edges.groupBy("node").agg(F.collect_set("other").alias("links"))
    )
    return NeighbourGraph(vectors, links, num_nodes)


def search_graph(
    graph: NeighbourGraph, queries: DataFrame, k: int, descent: NNDescentConfig
) -> tuple[DataFrame, float]:
    """Return edges from each query ``node`` to the ``k`` nearest nodes found (including itself), and the recall."""
    spark = graph.vectors.sparkSession
    checkpoint = _IterationCheckpoint(graph.vectors.sparkSession)
    query_vectors = stored(graph.vectors.join(queries, "node"), "queries")
    pending_count = F.expr("nvl(sum(size(waiting)), 0L)")
    initial_beams = query_vectors.selectExpr(
        "node", "array(node) others", "array(0D) distances", "array(node) waiting"
    )
    beams, num_queries = checkpoint.replace_counted(initial_beams, pending_count)
    if not num_queries:
        return _top_k_from_beams(beams, k), 1.0
    ground_truth = _compute_ground_truth(graph, queries, k, descent.audit_queries)
    beam_width = max(descent.beam, k)
    while True:
        num_pending = num_entries = num_queries * min(beam_width, graph.size)
        num_blocks = _block_count(
            spark, num_queries * min(descent.follows, beam_width, graph.size), descent
        )
        while num_pending > _BEAM_CONVERGENCE_THRESHOLD * num_entries:
            next_beams = _beam_search_step(
                beams, query_vectors, graph, num_blocks, beam_width, descent.follows
            )
            beams, num_pending = checkpoint.replace_counted(next_beams, pending_count)
            log.info(
                "A greedy step left %d nodes to follow in the beams of %d queries",
                num_pending,
                num_queries,
            )
        recall = _compute_recall(_top_k_from_beams(beams, k), ground_truth)
        log.info("Beams of %d nodes reach a recall of %.3f", beam_width, recall)
        if recall >= descent.min_recall or beam_width >= graph.size:
            return _top_k_from_beams(beams, k), recall
        beams = beams.withColumn("waiting", F.col("others"))
        beam_width = 2 * beam_width


class _IterationCheckpoint:
    """A Parquet checkpoint in shared storage that is replaced on each iteration."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = None

    def replace(self, rows: DataFrame) -> DataFrame:
        previous_path, self._path = self._path, new_scratch_path(
            self._spark, "neighbours"
        )
        rows.write.parquet(self._path)
        if previous_path:
            delete_path(self._spark, previous_path)
        return self._spark.read.schema(rows.schema).parquet(self._path)

    def replace_counted(
        self, rows: DataFrame, count_expr: Column
    ) -> tuple[DataFrame, int]:
        """Checkpoint ``rows`` and return them with the value of ``count_expr``, observed during the write."""
        observation = Observation()
        return (
            self.replace(rows.observe(observation, count_expr.alias("count"))),
            observation.get["count"],
        )


def _select_valid_vectors(embeddings: DataFrame, is_query: Column) -> DataFrame:
    rows = embeddings.select(
        cast_to_long("vec_id"),
        F.col("embedding").alias("vector"),
        is_query.alias("is_query"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    rows = rows.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    dimension_counts = rows.groupBy(F.size("vector").alias("length")).count()
    (dimension,) = dimension_counts.agg(
        F.max_by("length", F.struct("count", "length"))
    ).first()
    by_id = rows.filter(F.size("vector") == dimension).groupBy("vec_id")
    return stored(
        by_id.agg(
            F.min("vector").alias("vector"), F.bool_or("is_query").alias("is_query")
        ),
        "vectors",
    )


def _block_count(spark: SparkSession, rows: int, descent: NNDescentConfig) -> int:
    """Return a block count that bounds block size and uses all cores, unless that would make the blocks tiny."""
    min_blocks = rows / descent.block_rows
    return max(
        math.ceil(min_blocks),
        min(math.ceil(8 * min_blocks), spark.sparkContext.defaultParallelism),
        1,
    )


def _repartition_by_block(
    rows: DataFrame, num_blocks: int, key: str = "node"
) -> DataFrame:
    return rows.withColumn("block", F.pmod(F.hash(key), num_blocks)).repartitionById(
        num_blocks, "block"
    )


def _top_k_per_node(edges: DataFrame, k: int, *order_by: str | Column) -> DataFrame:
    """Return the top ``k`` rows per node. The limit is also applied before the shuffle, so hub nodes cause no skew."""
    row_number = F.row_number().over(Window.partitionBy("node").orderBy(*order_by))
    return (
        edges.withColumn("place", row_number).filter(F.col("place") <= k).drop("place")
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("other AS node", "node AS other", "distance", "fresh")


def _cogroup_by_block(
    block_rows: DataFrame,
    lookup_key: Column,
    nodes: DataFrame,
    num_blocks: int,
    func: partial,
) -> DataFrame:
    """Look up the ``nodes`` that each block references, then cogroup them with the block's rows and apply ``func``."""
    block_nodes = (
        block_rows.select("block", lookup_key.alias("node"))
        .distinct()
        .join(nodes, "node")
    )
    partitioned_nodes = block_nodes.withColumnRenamed(
        "block", "address"
    ).repartitionById(num_blocks, "address")
    cogrouped = block_rows.groupBy("block").cogroup(
        partitioned_nodes.groupBy("address")
    )
    return cogrouped.applyInArrow(
        lambda rows, vectors: func(rows, vectors), EDGES_SCHEMA
    )


def _nn_descent_step(
    edges: DataFrame, vectors: DataFrame, num_blocks: int, descent: NNDescentConfig
) -> DataFrame:
    incoming = _top_k_per_node(
        _reverse_edges(edges),
        descent.degree,
        F.desc("fresh"),
        F.xxhash64("node", "other"),
    )
    radii = edges.groupBy("node").agg(
        F.expr(f"IF(count(*) >= {descent.degree}, max(distance), NULL) AS radius")
    )
    nodes = vectors.join(radii, "node", "left").fillna(math.inf, ["radius"])
    neighbourhoods = _repartition_by_block(
        edges.union(incoming).drop("distance"), num_blocks
    )
    candidates = _cogroup_by_block(
        neighbourhoods,
        F.col("other"),
        nodes,
        num_blocks,
        partial(neighbour_lists.introductions, descent.offers),
    )
    by_block = _repartition_by_block(
        edges.withColumn("fresh", F.lit(False)).union(candidates), num_blocks
    ).groupBy("block")
    return by_block.applyInArrow(
        lambda block: neighbour_lists.shortest_edges(descent.degree, block),
        EDGES_SCHEMA,
    )


def _beam_search_step(
    beams: DataFrame,
    query_vectors: DataFrame,
    graph: NeighbourGraph,
    num_blocks: int,
    beam_width: int,
    max_expansions: int,
) -> DataFrame:
    """Expand each beam's first pending entries, compute candidate distances per shard and keep the nearest."""
    num_cores = beams.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(graph.size / _SHARD_ROWS),
        min(num_blocks, num_cores),
        math.ceil(num_blocks / 8),
    )
    frontier = beams.selectExpr(
        "node", f"explode(slice(waiting, 1, {max_expansions})) AS other"
    )
    frontier_links = frontier.join(
        graph.links.withColumnRenamed("node", "other"), "other"
    ).drop("other")
    radii = beams.selectExpr(
        "node", f"nvl(get(distances, {beam_width - 1}), double('inf')) AS radius"
    )

    def repartition_and_group(
        rows: DataFrame, key_name: str, key_expr: Column
    ) -> GroupedData:
        return (
            rows.withColumn(key_name, key_expr.cast("int"))
            .repartitionById(num_shards, key_name)
            .groupBy(key_name)
        )

    block_id = F.pmod(F.hash("node"), num_blocks)
    vector_type = dict(query_vectors.dtypes)["vector"]
    requests = (
        repartition_and_group(frontier_links, "block", block_id)
        .cogroup(
            repartition_and_group(
                query_vectors.join(radii, "node"), "address", block_id
            )
        )
        .applyInArrow(
            lambda links, queries: neighbour_lists.build_shard_requests(
                num_shards, links, queries
            ),
            f"node long, vector {vector_type}, radius double, shard long, others array<long>",
        )
    )
    responses = (
        repartition_and_group(requests, "shard", F.col("shard"))
        .cogroup(
            repartition_and_group(
                graph.vectors,
                "address",
                neighbour_lists.assign_shards(F.col("node"), num_shards),
            )
        )
        .applyInArrow(neighbour_lists.answers, RESPONSES_SCHEMA)
    )
    by_block = repartition_and_group(
        beams.unionByName(responses.withColumn("waiting", F.lit(None))),
        "block",
        block_id,
    )
    return by_block.applyInArrow(
        lambda block: neighbour_lists.advance_beams(beam_width, max_expansions, block),
        BEAMS_SCHEMA,
    )


def _top_k_from_beams(beams: DataFrame, k: int) -> DataFrame:
    top_k_expr = f"arrays_zip(slice(others, 1, {k}), slice(distances, 1, {k}))"
    return beams.selectExpr("node", f"inline({top_k_expr}) AS (other, distance)")


def _compute_ground_truth(
    graph: NeighbourGraph, queries: DataFrame, k: int, sample_size: int
) -> DataFrame:
    """Return the exact neighbour count (``wanted``) and maximum neighbour distance (``reach``) for sampled queries."""
    sampled_queries = (
        graph.vectors.join(queries, "node")
        .orderBy(F.xxhash64("node"))
        .limit(sample_size)
        .toArrow()
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from neighbour_lists.brute_force_edges(
                k, sampled_queries, pa.table(batch)
            ).to_batches()

    nearest = _top_k_per_node(
        graph.vectors.mapInArrow(search_batches, EDGES_SCHEMA).filter("node != other"),
        k - 1,
        "distance",
    )
    return stored(
        nearest.groupBy("node").agg(
            F.count("*").alias("wanted"), F.max("distance").alias("reach")
        ),
        "audit",
    )


def _compute_recall(edges: DataFrame, ground_truth: DataFrame) -> float:
    hits = F.count_if(F.expr("node != other AND distance <= reach")).alias("hits")
    per_query = edges.join(ground_truth, "node").groupBy("node", "wanted").agg(hits)
    return per_query.selectExpr("nvl(avg(least(hits, wanted) / wanted), 1D)").first()[0]
