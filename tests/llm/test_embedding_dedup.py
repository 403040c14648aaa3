"""Test that links and connected components found with HNSW match a brute-force comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from spokecast.llm import queries
from spokecast.llm.crowds import iter_link_blocks
from spokecast.llm.embedding_dedup import (
    SearchConfig,
    Shard,
    calibrate_beam_width,
    count_links,
    find_embedding_duplicates,
    find_links,
    replicate_to_shard_tasks,
)
from spokecast.llm.hnsw import Graph
from tests.llm.corpus import components, table, add_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def collect_dedup_results(spark, rows, search=SearchConfig()):
    result_df = find_embedding_duplicates(
        add_conflicting_columns(table(spark, rows, EMBEDDING_SCHEMA)), search
    )
    return sorted(
        result_df.select("vec_id", "n_links", "component_id", "kept").collect()
    )


@pytest.fixture(scope="module")
def shard():
    vectors = normalize_vectors(np.random.default_rng(1).normal(size=(2500, 48)))
    return Shard(
        np.arange(2500),
        np.ones(2500, int),
        vectors,
        Graph.build(vectors, degree=12, beam=32).layers,
    )


def test_graph_search_finds_nearest_neighbours(shard):
    query_vectors = shard.vectors[::50]
    exact_neighbours = np.argsort(-query_vectors @ shard.vectors.T, axis=1)[:, :10]
    approx_neighbours, _ = shard.graph.search(query_vectors, beam=128)
    assert [len(layer) for layer in shard.graph.layers] == [2500, 208, 17, 1]
    assert (
        np.mean(
            [
                np.isin(nearest, nodes[:10])
                for nearest, nodes in zip(exact_neighbours, approx_neighbours)
            ]
        )
        >= 0.9
    )


def test_calibrated_beam_width_meets_recall_target_and_generalises(shard):
    query_vectors = normalize_vectors(
        shard.vectors
        + np.random.default_rng(2).normal(scale=0.015, size=shard.vectors.shape)
    )
    beam, recall = calibrate_beam_width(shard, query_vectors, SearchConfig(beam=1))
    assert 1 < beam < 2500 and recall >= 0.99
    assert sum(
        len(nodes) for _, nodes in find_links(shard, query_vectors, 0.98, beam)
    ) >= 0.97 * len(query_vectors)


def make_clustered_shard(seed, noise):
    """Build a shard of two adjoining dense clusters, outliers around one, and isolated vectors, each with 1-3 copies."""
    rng = np.random.default_rng(seed)
    centre_a, centre_b = np.pad(
        [[1, 0], [np.cos(0.45), np.sin(0.45)]], ((0, 0), (0, 22))
    )
    cluster_specs = [
        (centre_a, noise, 600),
        (centre_b, noise, 300),
        (centre_a + centre_b, 2 * noise, 40),
        (centre_a, 0.07, 60),
        (0, 1, 300),
    ]
    vectors = np.vstack(
        [
            centre + rng.normal(scale=scale, size=(size, 24))
            for centre, scale, size in cluster_specs
        ]
    )
    return Shard(
        np.arange(1300),
        rng.integers(1, 4, size=1300),
        normalize_vectors(rng.permutation(vectors)),
    )


@pytest.mark.parametrize("noise", [1e-9, 0.005, 0.02, 0.03, 0.045])
@pytest.mark.parametrize(
    "itself", [True, False], ids=["within a shard", "between shards"]
)
def test_link_counts_are_exact_at_any_cluster_density(noise, itself):
    index = make_clustered_shard(4, noise).indexed(SearchConfig())
    shards = [index] if itself else [index, make_clustered_shard(5, noise)]
    vectors = np.vstack([shard.vectors for shard in shards])
    copies = np.concatenate([shard.copies for shard in shards])
    group_ids = np.arange(len(vectors)) // (1 if itself else 1300)
    adjacency = (vectors @ vectors.T >= 0.98) & (group_ids[:, None] != group_ids)
    result = count_links(index, shards[-1], 0.98, beam=32)
    assert index.crowds and np.array_equal(
        result.links, [copies[row].sum() for row in adjacency]
    )
    roots = np.arange(len(vectors))
    while not np.array_equal(
        next_roots := [
            roots[row].min(initial=root) for row, root in zip(adjacency, roots)
        ],
        roots,
    ):
        roots = np.array(next_roots)
    assert np.array_equal(result.roots, roots)


def test_dense_cluster_collapses_to_one_node_and_skips_pairwise_comparison():
    vectors = normalize_vectors(
        1 + np.random.default_rng(6).normal(scale=0.03, size=(8000, 64))
    )
    index = Shard(np.arange(8000), np.ones(8000, int), vectors).indexed(SearchConfig())
    (cluster,) = index.crowds
    assert len(index.points) == 1
    assert all(
        block.linked is None
        for block in iter_link_blocks(cluster, vectors, vectors, cluster.members, 0.98)
    )
    result = count_links(index, index, 0.98, beam=16)
    assert set(result.links) == {7999} and set(result.roots) == {0}


def test_each_shard_pair_is_compared_once_in_tasks_of_bounded_size(spark):
    rows = [
        (num_shards, shard)
        for num_shards in range(1, 14)
        for shard in range(num_shards)
    ]
    assignments = replicate_to_shard_tasks(
        table(spark, rows, "shards long, shard long"), visits=2
    ).collect()
    query_rows = [row for row in assignments if row.visit]
    shard_pairs = sorted(
        (row.shards, *sorted([row.shard, row.host])) for row in query_rows
    )
    assert shard_pairs == [
        (num_shards, *pair)
        for num_shards in range(1, 14)
        for pair in combinations(range(num_shards), 2)
    ]
    task_sizes = Counter((row.shards, row.host, row.turn) for row in query_rows)
    index_tasks = sorted(
        (row.shards, row.shard, row.turn) for row in assignments if not row.visit
    )
    assert max(task_sizes.values()) == 2 and index_tasks == sorted(
        {*task_sizes, *[(*row, 0) for row in rows]}
    )


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(shard_rows=10_000),
        SearchConfig(shard_rows=150),
        SearchConfig(shard_bytes=60 * 16 * 8, visits=3),
    ],
    ids=["one shard", "several shards", "several turns"],
)
def test_clusters_chains_and_exact_duplicates_match_brute_force(spark, search):
    rng = np.random.default_rng(3)
    isolated = normalize_vectors(rng.normal(size=(400, 16)))
    chain = np.pad(
        [[np.cos(step * 0.15), np.sin(step * 0.15)] for step in range(20)],
        ((0, 0), (0, 14)),
    )
    cluster = isolated[0] + rng.normal(scale=0.02, size=(250, 16))
    borderline = isolated[:60] + rng.normal(scale=0.05, size=(60, 16))
    vectors = np.vstack(
        [chain, cluster, isolated, borderline, isolated[[5] * 30], 3 * isolated[:9]]
    )
    labels = np.where(
        np.arange(len(vectors)) < 270, 0, rng.integers(2, size=len(vectors))
    )
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in component_ids.items()
    ]
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    assert collect_dedup_results(spark, rows, search) == expected


def test_empty_shards_add_no_links(spark):
    rows = [(vec_id, [1.0, vec_id / 1000], vec_id % 2) for vec_id in range(24)]
    expected = [(vec_id, 11, vec_id % 2, vec_id < 2) for vec_id in range(24)]
    assert (
        collect_dedup_results(spark, rows, SearchConfig(shard_rows=1, visits=4))
        == expected
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
        (14, [1.0, 1.0, 0.0], 1),
        (15, [1.0], 1),
    ]
    rows += [
        (20, [1e300, 1e300], 1),
        (21, [1e-300, 1e-300], 1),
        (21, [1e-300, 1e-300], 1),
        (None, [1.0, 1.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(16)]
    assert collect_dedup_results(spark, rows) == [
        *singletons,
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_dedup_results(spark, []) == []


def test_sample_data_has_one_row_per_vector_and_meets_recall_target(spark, small_dir):
    groups = queries.embedding_groups(spark, small_dir).collect()
    assert (
        len(groups) == queries.read_corpus_table(spark, small_dir, "embeddings").count()
    )
    assert min(row.audited_recall for row in groups) >= 0.99
