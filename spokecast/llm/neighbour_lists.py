"""Per-block operations for building and searching a nearest-neighbour graph.

An edge has a source ``node``, an ``other`` node, their ``distance``, and a ``fresh`` flag if the last iteration added it.
A query's beam is one row: the candidates (``others``), their ascending ``distances``, and the unexpanded ones (``waiting``).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from spokecast.llm.runtime import (
    to_list_array,
    flatten_list_array,
    offsets,
    concat_ranges,
    run_start_mask,
)

EDGES_SCHEMA = "node long, other long, distance double, fresh boolean"
RESPONSES_SCHEMA = "node long, others array<long>, distances array<double>"
BEAMS_SCHEMA = f"{RESPONSES_SCHEMA}, waiting array<long>"

_ENTRIES_PER_STEP = 2**20
_PRIME, _MULTIPLIER = 2**31 - 1, 1_583_458_089


def random_edges(count: int, block: pa.Table) -> pa.Table:
    """Generate up to ``count`` random edges per node within a block. The first, ``in_ring``, links to the next node."""
    block = block.sort_by("order")
    nodes = block["node"].to_numpy()
    num_nodes = block.num_rows
    shifts = np.random.default_rng(abs(block["order"][0].as_py())).integers(
        1, max(num_nodes, 2), (num_nodes, count)
    )
    shifts[:, 0] = 1
    src = np.repeat(np.arange(num_nodes), count)
    dst = (src + shifts.ravel()) % num_nodes
    edges = _build_edge_table(
        nodes[src], nodes[dst], _euclidean_distances(_to_vector_matrix(block), src, dst)
    )
    return edges.append_column("in_ring", [shifts.ravel() == 1]).filter(src != dst)


def introductions(offers: int, circles: pa.Table, members: pa.Table) -> pa.Table:
    """Run the NN-descent local join: propose edges from each member of a neighbourhood to its nearest other members.

    A pair is skipped if neither of its edges is fresh, since it has already been compared, or if its
    distance is not within the ``radius`` of the member's neighbour list.

    Args:
        offers: Maximum number of candidate edges per member from one neighbourhood.
        circles: The neighbourhoods, as edges from the block's nodes to their forward and reverse neighbours.
        members: ``node``, ``vector`` and ``radius`` of every destination node of these edges.
    """
    if not circles.num_rows:
        return _build_edge_table(*np.empty((2, 0), np.int64), np.empty(0))
    circles = circles.group_by(["node", "other"], use_threads=False).aggregate(
        [("fresh", "any")]
    )
    circles = circles.sort_by([("node", "ascending"), ("other", "ascending")])
    positions = _places(circles["node"].to_numpy())
    member_idx = np.full((np.sum(positions == 0), positions.max() + 1), -1)
    fresh = np.zeros(member_idx.shape, bool)
    coords = np.cumsum(positions == 0) - 1, positions
    member_idx[coords], fresh[coords] = (
        _node_indices(circles["other"], members),
        circles["fresh_any"].to_numpy(),
    )

    vectors = _to_vector_matrix(members)
    radii = members["radius"].to_numpy()
    nodes = members["node"].to_numpy()
    chunk_size = max(
        _ENTRIES_PER_STEP
        // (member_idx.shape[1] * max(member_idx.shape[1], vectors.shape[1])),
        1,
    )
    chunks = (
        slice(start, start + chunk_size)
        for start in range(0, len(member_idx), chunk_size)
    )
    candidates = [
        _nearest_in_neighbourhoods(
            vectors, radii, member_idx[chunk], fresh[chunk], offers
        )
        for chunk in chunks
    ]
    src, dst, distances = map(np.concatenate, zip(*candidates))
    unique_idx = np.unique(src * len(nodes) + dst, return_index=True)[1]
    return _build_edge_table(
        nodes[src[unique_idx]], nodes[dst[unique_idx]], distances[unique_idx]
    )


def _nearest_in_neighbourhoods(
    vectors: np.ndarray,
    radii: np.ndarray,
    member_idx: np.ndarray,
    fresh: np.ndarray,
    offers: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Centre on one member so that the dot products do not lose the small distances between near-duplicates.
    centred = vectors[member_idx] - vectors[member_idx[:, :1]].astype(np.float64)
    sq_norms = np.where(
        member_idx >= 0, np.einsum("cmd,cmd->cm", centred, centred), np.inf
    )
    partial_sq_dists = centred @ (-2 * centred).transpose(0, 2, 1)
    partial_sq_dists += sq_norms[:, None, :]
    partial_sq_dists[
        ~(fresh[:, :, None] | fresh[:, None, :])
        | np.identity(member_idx.shape[1], bool)
    ] = np.inf
    candidates = []
    for _ in range(offers):
        nearest = partial_sq_dists.argmin(axis=2)[:, :, None]
        distances = np.sqrt(
            np.maximum(
                np.take_along_axis(partial_sq_dists, nearest, 2)[:, :, 0] + sq_norms, 0
            )
        )
        np.put_along_axis(partial_sq_dists, nearest, np.inf, 2)
        in_radius = distances < radii[member_idx]
        candidates.append(
            (
                member_idx[in_radius],
                np.take_along_axis(member_idx, nearest[:, :, 0], 1)[in_radius],
                distances[in_radius],
            )
        )
    return tuple(map(np.concatenate, zip(*candidates)))


def shortest_edges(count: int, edges: pa.Table) -> pa.Table:
    """Deduplicate edges, preferring non-fresh ones, and keep the ``count`` shortest per node. Ties go to the lower id."""
    edges = edges.sort_by(
        [(name, "ascending") for name in ("node", "other", "fresh", "distance")]
    )
    edges = edges.filter(
        run_start_mask(edges["node"].to_numpy(), edges["other"].to_numpy())
    )
    edges = edges.sort_by([("node", "ascending"), ("distance", "ascending")])
    return edges.filter(_places(edges["node"].to_numpy()) < count).select(
        ["node", "other", "distance", "fresh"]
    )


def assign_shards(nodes: np.ndarray | Column, num_shards: int) -> np.ndarray | Column:
    """Return the shard that holds each node's vector, using a hash that is identical in Spark and NumPy."""
    return (nodes % _PRIME + _PRIME) * _MULTIPLIER % _PRIME % num_shards


def build_shard_requests(
    num_shards: int, query_links: pa.Table, queries: pa.Table
) -> pa.Table:
    """Build one request per query and required ``shard``, listing the distinct ``others`` to compute distances to.

    Args:
        num_shards: The number of shards.
        query_links: Rows of a query's ``node`` and the ``links`` of one of its beam entries.
        queries: ``node`` and ``vector`` of each query, and the ``radius`` beyond which its beam rejects candidates.
    """
    links, counts = flatten_list_array(query_links["links"])
    encoded = pa.array(links).dictionary_encode()
    nodes = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    request_keys = (
        np.repeat(_node_indices(query_links["node"], queries), counts) * num_shards
        + assign_shards(nodes, num_shards)[codes]
    )
    pair_keys = np.sort(request_keys * len(nodes) + codes)
    request_keys, codes = np.divmod(pair_keys[run_start_mask(pair_keys)], len(nodes))
    starts = np.flatnonzero(run_start_mask(request_keys))
    query_idx, shard = np.divmod(request_keys[starts], num_shards)
    requests = (
        queries.select(["node", "vector", "radius"])
        .take(query_idx)
        .append_column("shard", pa.array(shard))
    )
    return requests.append_column(
        "others", to_list_array(nodes[codes], np.append(starts, len(codes)))
    )


def answers(asked: pa.Table, members: pa.Table) -> pa.Table:
    """Compute distances for the requests to the shard of ``members``, keeping candidates within each query's radius."""
    others, counts = flatten_list_array(asked["others"])
    request_idx = np.repeat(np.arange(asked.num_rows), counts)
    distances = np.empty(0)
    if len(others):
        vectors = np.vstack([_to_vector_matrix(members), _to_vector_matrix(asked)])
        distances = _euclidean_distances(
            vectors, request_idx + members.num_rows, _node_indices(others, members)
        )
    in_radius = distances <= asked["radius"].to_numpy()[request_idx]
    bounds = offsets(np.bincount(request_idx[in_radius], minlength=asked.num_rows))
    list_columns = {
        "others": to_list_array(others[in_radius], bounds),
        "distances": to_list_array(distances[in_radius], bounds),
    }
    return pa.table({"node": asked["node"], **list_columns}).filter(np.diff(bounds) > 0)


def advance_beams(
    beam_width: int, num_expanded: int, candidate_lists: pa.Table
) -> pa.Table:
    """Merge beams with their shard responses and keep each query's ``beam_width`` nearest candidates.

    Args:
        beam_width: The maximum number of entries in a beam.
        num_expanded: How many of each beam's ``waiting`` entries were just expanded.
        candidate_lists: The union of the beams and the responses, which have a null ``waiting``.
    """
    is_beam = candidate_lists["waiting"].is_valid()
    pending_lists = pc.list_slice(candidate_lists["waiting"], num_expanded)
    nodes, row_to_query = np.unique(
        candidate_lists["node"].to_numpy(), return_inverse=True
    )
    (others, counts), (pending, pending_counts) = flatten_list_array(
        candidate_lists["others"]
    ), flatten_list_array(pending_lists)
    query_idx, in_beam = np.repeat(row_to_query, counts), np.repeat(
        is_beam.to_numpy(), counts
    )
    top_edges = shortest_edges(
        beam_width,
        _build_edge_table(
            query_idx,
            others,
            flatten_list_array(candidate_lists["distances"])[0],
            fresh=~in_beam,
        ),
    )
    query_idx, others = top_edges["node"].to_numpy(), top_edges["other"].to_numpy()

    codes = (
        pa.array(np.concatenate([others, pending]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    pair_keys = (
        np.concatenate([query_idx, np.repeat(row_to_query, pending_counts)])
        * len(codes)
        + codes
    )
    is_pending = top_edges["fresh"].to_numpy() | np.isin(
        pair_keys[: len(query_idx)], pair_keys[len(query_idx) :], assume_unique=True
    )
    bounds, pending_bounds = (
        offsets(np.bincount(idx, minlength=len(nodes)))
        for idx in (query_idx, query_idx[is_pending])
    )
    list_columns = {
        "others": to_list_array(others, bounds),
        "distances": to_list_array(top_edges["distance"].to_numpy(), bounds),
    }
    return pa.table(
        {
            "node": nodes,
            **list_columns,
            "waiting": to_list_array(others[is_pending], pending_bounds),
        }
    )


def brute_force_edges(count: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return the edges from each query to its ``count`` nearest candidates, found by exhaustive search."""
    query_vectors = _to_vector_matrix(queries).astype(np.float64)
    candidate_vectors = _to_vector_matrix(candidates).astype(np.float64)
    centred = candidate_vectors - candidate_vectors[0]
    partial_sq_dists = (centred**2).sum(axis=1) - 2 * (
        query_vectors - candidate_vectors[0]
    ) @ centred.T
    count = min(count, len(candidate_vectors))
    src = np.repeat(np.arange(len(query_vectors)), count)
    dst = np.argpartition(partial_sq_dists, count - 1)[:, :count].ravel()
    distances = _euclidean_distances(
        np.vstack([query_vectors, candidate_vectors]), src, dst + len(query_vectors)
    )
    return _build_edge_table(
        queries["node"].to_numpy()[src], candidates["node"].to_numpy()[dst], distances
    )


def _build_edge_table(
    nodes: np.ndarray,
    others: np.ndarray,
    distances: np.ndarray,
    fresh: bool | np.ndarray = True,
) -> pa.Table:
    return pa.table(
        {
            "node": nodes,
            "other": others,
            "distance": distances,
            "fresh": np.full(len(nodes), fresh),
        }
    )


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return flatten_list_array(table["vector"])[0].reshape(table.num_rows, -1)


def _node_indices(nodes: np.ndarray | pa.ChunkedArray, members: pa.Table) -> np.ndarray:
    return pc.index_in(nodes, members["node"]).to_numpy().astype(np.int64)


def _places(sorted_nodes: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its run of equal nodes."""
    run_lengths = np.diff(
        np.flatnonzero(run_start_mask(sorted_nodes)), append=len(sorted_nodes)
    )
    return concat_ranges(np.zeros_like(run_lengths), run_lengths)


def _euclidean_distances(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute Euclidean distances in double precision, directly from the vector differences."""
    distances = np.empty(len(left))
    chunk_size = max(_ENTRIES_PER_STEP // 16 // vectors.shape[1], 1)
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        distances[chunk] = np.sqrt(
            (
                (vectors[left[chunk]].astype(np.float64) - vectors[right[chunk]]) ** 2
            ).sum(axis=1)
        )
    return distances
