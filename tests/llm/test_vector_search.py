import math

import numpy as np
import pytest

from quotemill.llm.graph_search import build_graph_index, search_graph_index
from quotemill.llm.pivot_search import (
    PivotShard,
    build_pivot_index,
    compute_pivot_distances,
    quantize,
    search_pivot_index,
)
from quotemill.llm.pruned_graph import PrunedGraph
from quotemill.llm.queries import find_approximate_neighbours, exact_neighbours
from quotemill.statements import get_job_sql
from tests.llm.corpus import make_df, read_table_rows
from tests.support import assert_same_rows, run_sql

INVALID_VECTORS = [
    (50, None),
    (51, [1.0, None]),
    (52, [math.nan, 1.0]),
    (53, [-math.inf]),
    (None, [9.0]),
]
EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (0, [1.0, 0.0]),
    (0, [7.0, 7.0]),
    (4, [1.0, 0.0]),
    (2, [1.0, 0.0]),
    (3, [-0.5]),
    (1, [2.0, 0.0, 5.0]),
    (5, [0.0, 0.0]),
    (6, []),
    *INVALID_VECTORS,
]


def make_embeddings_df(spark, rows):
    schema = "vec_id long, embedding array<double>, shard string"
    return make_df(spark, [(*row, "clash") for row in rows], schema)


def brute_force_search(matrix: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    hits = []
    for query_id in range(0, len(matrix), query_stride):
        scores = (matrix * matrix[query_id]).cumsum(axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return hits


def recall(actual: list, expected: list[tuple]) -> float:
    """Return the fraction of expected hits retrieved with an exactly matching score."""
    expected_hits, actual_hits = (
        {(hit[0], *hit[2:]) for hit in hits} for hits in (expected, actual)
    )
    assert len(actual) == len(actual_hits) == len(expected_hits)
    return len(expected_hits & actual_hits) / len(expected_hits)


def test_pivot_search_prunes_most_clustered_vectors_without_losing_recall():
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (30, 16))
    vectors = centres[rng.integers(30, size=3000)] + rng.integers(-20, 20, (3000, 16))
    shard = PivotShard(np.arange(3000), vectors, compute_pivot_distances(vectors, 32))
    neighbours = [
        shard.top(vectors[query_id], query_id, 10)[0].tolist()
        for query_id in range(0, 3000, 100)
    ]
    assert sum(neighbours, []) == [
        hit[2] for hit in brute_force_search(vectors, 100, 10)
    ]
    assert shard.evaluated < 0.15 * 30 * 3000
    assert (shard.score_bounds(vectors[7]) >= vectors @ vectors[7]).all()


def test_exact_search_breaks_ties_across_shards_and_blocks(spark):
    matrix = np.random.default_rng(1).integers(-2, 3, (900, 3)) / 3
    matrix[::3] = matrix[0]
    vectors_df = quantize(make_embeddings_df(spark, enumerate(matrix.tolist())), 1024)
    index = build_pivot_index(vectors_df, pivots=4, shard_rows=250, min_shards=1)
    neighbours_df = search_pivot_index(
        index, vectors_df.filter("vec_id % 10 = 0"), 10, block_rows=40
    )
    assert sorted(neighbours_df.collect()) == brute_force_search(
        np.floor(matrix * 1024), 10, 10
    )


def test_exact_search_handles_edge_case_vectors(spark):
    vectors_df = quantize(
        make_embeddings_df(spark, [*EDGE_CASE_VECTORS, (7, [1e30])]), 2
    )
    neighbours = search_pivot_index(
        build_pivot_index(vectors_df, shard_rows=2), vectors_df, 10
    ).collect()
    assert {row.query_id for row in neighbours} == set(range(7))
    hits = [(row.vec_id, row.score) for row in sorted(neighbours) if row.query_id == 0]
    assert hits == [(1, 8), (2, 4), (4, 4), (5, 0), (6, 0), (3, -2)]


def test_exact_search_matches_reference_sql(spark, tiny_dir):
    expected = run_sql(tiny_dir, get_job_sql("exact_neighbours"))
    assert_same_rows(exact_neighbours(spark, tiny_dir), expected)


@pytest.mark.parametrize("relaxation, expected", [(1.0, [1, 3]), (1.2, [1, 3, 4])])
def test_pruning_keeps_diverse_edges_and_relaxation_adds_long_edges(
    relaxation, expected
):
    graph = PrunedGraph(
        np.array([[0.0], [1.0], [2.0], [-3.0], [10.0]]), np.zeros((5, 1), int)
    )
    neighbours = graph.prune(
        np.array([0]), np.array([[4, 3, 2, 1, graph.none]]), 4, relaxation
    )
    assert neighbours[neighbours != graph.none].tolist() == expected


@pytest.mark.parametrize("count", [1, 2, 17, 200])
def test_full_width_beam_search_returns_every_node_exactly_once(count):
    points = np.random.default_rng(3).normal(size=(count, 8))
    neighbours = PrunedGraph.build(points, 16, 32, 1.2).search(points, count)
    assert (np.sort(neighbours) == np.arange(count)).all()


@pytest.mark.parametrize("shape", ["unequal lengths", "copies and a dense cluster"])
def test_graph_search_has_high_recall_on_skewed_distributions(spark, shape):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 32))
    if shape == "unequal lengths":
        matrix *= np.exp(rng.normal(0, 0.5, (3000, 1)))
    else:
        matrix[::3] = matrix[0]
        matrix[1::6] = matrix[1] + rng.normal(0, 0.01, (500, 32))
    embeddings_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    index = build_graph_index(embeddings_df, shard_rows=1500, min_shards=1)
    neighbours_df = search_graph_index(
        index, embeddings_df.filter("vec_id % 20 = 0"), 20, block_rows=100
    )
    assert recall(neighbours_df.collect(), brute_force_search(matrix, 20, 20)) >= 0.95
    assert sorted(n for row in index.select("vec_ids").collect() for n in row[0]) == [
        *range(3000)
    ]


def test_graph_search_handles_edge_case_vectors(spark):
    embeddings_df = make_embeddings_df(spark, EDGE_CASE_VECTORS)
    neighbours = search_graph_index(
        build_graph_index(embeddings_df, shard_rows=2), embeddings_df, 20
    ).collect()
    assert {row.query_id for row in neighbours} == set(range(5))
    hits = [(row.vec_id, row.score) for row in sorted(neighbours) if row.query_id == 0]
    assert hits == [(1, 2.0), (2, 1.0), (4, 1.0), (3, -0.5)]


def test_search_returns_no_rows_without_valid_vectors(spark):
    invalid_df = make_embeddings_df(spark, INVALID_VECTORS)
    empty_df = quantize(make_embeddings_df(spark, []), 1024)
    queries_df = make_embeddings_df(spark, EDGE_CASE_VECTORS)
    assert (
        search_graph_index(build_graph_index(invalid_df), queries_df, 5).collect() == []
    )
    assert search_pivot_index(build_pivot_index(empty_df), empty_df, 5).collect() == []


def test_graph_search_has_high_recall_on_sample_embeddings(spark, tiny_dir):
    rows = sorted(
        read_table_rows(tiny_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_search(np.array([row["embedding"] for row in rows]), 20, 20)
    assert (
        recall(find_approximate_neighbours(spark, tiny_dir).collect(), expected) >= 0.98
    )
