"""Test NN-Descent graph construction and beam search against brute-force nearest neighbours."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spokecast.llm import neighbour_lists, queries
from spokecast.llm.nearest_neighbours import (
    NNDescentConfig,
    build_graph,
    nearest_neighbours,
)
from tests.llm.corpus import table, add_conflicting_columns


def make_embeddings_df(spark, rows):
    return add_conflicting_columns(
        table(spark, list(rows), "vec_id long, embedding array<double>")
    )


def brute_force_neighbours(vectors, query_id, k):
    return sorted(
        (math.dist(vectors[query_id], vector), vec_id)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    )[:k]


def collect_neighbours(neighbours_df):
    neighbours_by_query = {}
    for query_id, rank, neighbour_id, distance, _ in sorted(neighbours_df.collect()):
        neighbours_by_query.setdefault(query_id, []).append((distance, neighbour_id))
        assert rank == len(neighbours_by_query[query_id])
    return neighbours_by_query


def compute_recall(actual, vectors, k):
    for query_id, neighbours in actual.items():
        assert (
            neighbours == sorted(neighbours)
            and len({vec_id for _, vec_id in neighbours} - {query_id}) == k
        )
        assert [distance for distance, _ in neighbours] == pytest.approx(
            [math.dist(vectors[query_id], vectors[vec_id]) for _, vec_id in neighbours],
            rel=1e-14,
        )
    ground_truth = {
        query_id: {vec_id for _, vec_id in brute_force_neighbours(vectors, query_id, k)}
        for query_id in actual
    }
    return np.mean(
        [
            vec_id in ground_truth[query_id]
            for query_id, neighbours in actual.items()
            for _, vec_id in neighbours
        ]
    )


def test_nn_descent_graph_has_high_recall_across_blocks(spark):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(600, 6)).tolist()))
    nodes_df = table(spark, list(vectors.items()), "node long, vector array<double>")
    adjacency = dict(
        build_graph(
            nodes_df, NNDescentConfig(degree=10, block_rows=150)
        ).links.collect()
    )
    assert (
        np.mean(
            [
                neighbour in adjacency[node]
                for node in vectors
                for _, neighbour in brute_force_neighbours(vectors, node, 5)
            ]
        )
        > 0.95
    )
    assert max(map(len, adjacency.values())) <= 2 * 10 + 2


def test_beam_widens_until_recall_target_is_met_with_exact_and_near_duplicates(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(500, 12))
    near_duplicates = base_vectors[0] + 0.01 * rng.normal(size=(150, 12))
    vectors = dict(
        enumerate(
            rng.permutation(
                [*base_vectors, *near_duplicates, *[base_vectors[1]] * 300]
            ).tolist()
        )
    )
    low_recall_config = NNDescentConfig(
        degree=8, settled_share=0.5, beam=12, block_rows=10**5
    )
    neighbours_df = nearest_neighbours(
        make_embeddings_df(spark, vectors.items()),
        F.col("vec_id") % 10 == 0,
        descent=low_recall_config,
    )
    actual = collect_neighbours(neighbours_df)
    assert sorted(actual) == list(range(0, 950, 10))
    assert (
        compute_recall(actual, vectors, 10) >= 0.93
        and neighbours_df.first().audited_recall >= 0.95
    )


def test_sends_one_vector_per_query_and_shard_regardless_of_candidate_count():
    links = [list(range(-300, 3000, 3)), list(range(0, 6000, 3))]
    query_table = pa.table({"node": [7], "vector": [[1.0, 2.0]], "radius": [math.inf]})
    requests = neighbour_lists.build_shard_requests(
        3, pa.table({"node": [7, 7], "links": links}), query_table
    ).to_pylist()
    assert [(request["shard"], request["vector"]) for request in requests] == [
        (shard, [1.0, 2.0]) for shard in range(3)
    ]
    assert sorted(
        candidate for request in requests for candidate in request["others"]
    ) == list(range(-300, 6000, 3))
    assert max(len(request["others"]) for request in requests) < 800


def test_candidates_over_the_per_step_limit_are_expanded_in_later_steps(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).normal(size=(40, 4)).tolist(), start=-20)
    )
    config = NNDescentConfig(
        degree=4, settled_share=1.0, beam=40, min_recall=0.0, block_rows=16, follows=8
    )
    actual = collect_neighbours(
        nearest_neighbours(
            make_embeddings_df(spark, vectors.items()),
            F.col("vec_id") % 10 == 0,
            39,
            config,
        )
    )
    assert compute_recall(actual, vectors, 39) == 1


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    valid_vectors = {
        9: [1.0, 1.0],
        4: [1.0, 2.0],
        2: [2.0, 1.0],
        7: [1.0, 1.0],
        1: [1.0, 2.0],
        -3: [0.0, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 1.0]),
        (9, [1.0, 1.0]),
        (9, [5.0, 5.0]),
    ]
    actual = collect_neighbours(
        nearest_neighbours(make_embeddings_df(spark, rows), F.lit(True))
    )
    assert actual == {
        query_id: brute_force_neighbours(valid_vectors, query_id, 10)
        for query_id in valid_vectors
    }


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_no_rows_when_queries_or_candidates_are_missing(spark, rows):
    assert (
        nearest_neighbours(
            make_embeddings_df(spark, rows), F.col("vec_id") == 0
        ).collect()
        == []
    )


def test_sample_embeddings_meet_recall_target(spark, small_dir):
    vectors = dict(
        queries.read_corpus_table(spark, small_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    actual = collect_neighbours(queries.embedding_neighbours(spark, small_dir))
    assert set(actual) == {vec_id for vec_id in vectors if vec_id % 100 == 0}
    assert compute_recall(actual, vectors, 10) >= 0.95
