"""Dense clusters of near-duplicate unit vectors, used to count similarity links without enumerating them.

A cluster is a ball around its centroid. For most members, the triangle inequality on angles determines
whether they are linked to a query. Dot products are computed only for the rest, in blocks of bounded size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Well above the rounding error of an angle near zero, which is about 1e-8.
ANGLE_MARGIN = 1e-6

_LEADERS_PER_STEP = 128
_MIN_CLUSTER_SIZE = 32
_QUERIES_PER_BLOCK, _MEMBERS_PER_BLOCK = 256, 4096


class DenseCluster(NamedTuple):
    """A centroid (``centre``), member indices (``members``) and their ascending angles from it (``radii``)."""

    centre: np.ndarray
    members: np.ndarray
    radii: np.ndarray


class LinkBlock(NamedTuple):
    """A block of query indices (``asking``) and cluster member indices (``members``).

    ``linked`` is a boolean matrix of the linked pairs, or None if all pairs are linked.
    """

    asking: np.ndarray
    members: np.ndarray
    linked: np.ndarray | None


def find_dense_clusters(vectors: np.ndarray, max_angle: float) -> list[DenseCluster]:
    """Find disjoint clusters, each within ``max_angle`` of a leader vector. ``vectors`` must be in random order.

    Candidate leaders are tested in batches until a batch yields no cluster. The remaining vectors are
    sparse enough for pairwise comparison, so a missed cluster increases run time but loses no links.
    """
    vectors_f32 = vectors.astype(np.float32)
    min_cosine = np.cos(min(max_angle, np.pi / 4))
    unassigned = np.ones(len(vectors), bool)
    clusters = []
    cursor = 0
    while len(
        leaders := np.flatnonzero(unassigned[cursor:])[:_LEADERS_PER_STEP] + cursor
    ):
        prev_num_clusters = len(clusters)
        cursor = leaders[-1] + 1
        is_neighbour = (
            vectors_f32[leaders] @ vectors_f32.T >= np.float32(min_cosine)
        ) & unassigned
        for neighbour_mask in is_neighbour[
            is_neighbour.sum(axis=1) >= _MIN_CLUSTER_SIZE
        ]:
            if (
                len(members := np.flatnonzero(neighbour_mask & unassigned))
                >= _MIN_CLUSTER_SIZE
            ):
                unassigned[members] = False
                clusters.append(_build_centroid_cluster(vectors, members))
        if len(clusters) == prev_num_clusters:
            break
    return clusters


def iter_link_blocks(
    cluster: DenseCluster,
    vectors: np.ndarray,
    queries: np.ndarray,
    query_indices: np.ndarray,
    threshold: float,
) -> Iterator[LinkBlock]:
    """Yield disjoint blocks covering every link between ``queries[query_indices]`` and the cluster's members."""
    max_angle = safe_arccos(threshold)
    query_angles = safe_arccos(queries[query_indices] @ cluster.centre)
    order = np.argsort(query_angles, kind="stable")
    for query_start in range(0, len(order), _QUERIES_PER_BLOCK):
        block = order[query_start : query_start + _QUERIES_PER_BLOCK]
        radius_bounds = (
            np.array(
                [
                    max_angle - query_angles[block[-1]],
                    query_angles[block[0]] - max_angle,
                ]
            )
            - ANGLE_MARGIN
        )
        num_guaranteed, num_pruned = np.searchsorted(cluster.radii, radius_bounds)
        if num_guaranteed:
            yield LinkBlock(
                query_indices[block], cluster.members[:num_guaranteed], None
            )
        for member_start in range(
            max(num_guaranteed, num_pruned), len(cluster.members), _MEMBERS_PER_BLOCK
        ):
            members = cluster.members[member_start : member_start + _MEMBERS_PER_BLOCK]
            yield LinkBlock(
                query_indices[block],
                members,
                queries[query_indices[block]] @ vectors[members].T >= threshold,
            )


def safe_arccos(cosines: np.ndarray | float) -> np.ndarray:
    """Return the arccosine, clipping the input to ``[-1, 1]`` to guard against rounding error."""
    return np.arccos(np.clip(cosines, -1, 1))


def _build_centroid_cluster(vectors: np.ndarray, members: np.ndarray) -> DenseCluster:
    vector_sum = vectors[members].sum(axis=0)
    centroid = vector_sum / np.linalg.norm(vector_sum)
    radii = safe_arccos(vectors[members] @ centroid)
    order = np.argsort(radii, kind="stable")
    return DenseCluster(centroid, members[order], radii[order])
