"""Tests for k-means tree nearest neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from bedwave.llm.kmeans_tree import KMeansTree
from bedwave.llm.neighbours import (
    TreeSearchConfig,
    build_index,
    calibrate_leaf_visits,
    nearest_neighbours,
)
from tests.llm.support import table
from tests.support import assert_rows, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"
SMALL_TREE_SEARCH = TreeSearchConfig(
    sample_rows=1500, branching=6, leaf_size=12, shard_rows=400, block_queries=120
)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))[rng.integers(40, size=count)]
    return (centres + 0.5 * rng.normal(size=(count, 16))) * rng.uniform(
        0.5, 2, size=(count, 1)
    )


def make_embeddings_df(spark, vectors: np.ndarray):
    return table(spark, enumerate(vectors.tolist()), SCHEMA)


def brute_force_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    ranked_ids = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
    return ranked_ids[ranked_ids != query_id][:k].tolist()


def test_meets_recall_target_without_visiting_most_leaves(spark):
    vectors = make_clustered_vectors(4000)
    embeddings = make_embeddings_df(spark, vectors)
    queries = embeddings.filter("vec_id % 10 = 0")
    neighbours = collect_sorted_rows(
        nearest_neighbours(queries, embeddings, 10, SMALL_TREE_SEARCH)
    )
    expected = {
        query_id: brute_force_neighbours(vectors, query_id, 10)
        for query_id in range(0, 4000, 10)
    }
    assert [row[:2] for row in neighbours] == [
        (query_id, i + 1) for query_id in expected for i in range(10)
    ]
    assert (
        np.mean([vec_id in expected[query_id] for query_id, _, vec_id, _ in neighbours])
        >= 0.93
    )
    dot_products = [
        vectors[query_id] @ vectors[vec_id] for query_id, _, vec_id, _ in neighbours
    ]
    assert [score for *_, score in neighbours] == pytest.approx(dot_products, rel=1e-12)
    index = build_index(embeddings, SMALL_TREE_SEARCH)
    assert index.rows.count() == 4000
    assert (
        calibrate_leaf_visits(index, queries, 10, SMALL_TREE_SEARCH)
        < len(index.tree) / 4
    )


def test_duplicate_vectors_do_not_skew_shards_and_ties_break_by_id(spark):
    vectors = make_clustered_vectors(3000)
    vectors[::3] = 3 * vectors[0]
    embeddings = make_embeddings_df(spark, vectors)
    shard_sizes = (
        build_index(embeddings, SMALL_TREE_SEARCH).rows.groupBy("shard").count()
    )
    assert (
        max(size for _, size in shard_sizes.collect())
        < 1.3 * SMALL_TREE_SEARCH.shard_rows
    )
    neighbours = nearest_neighbours(
        embeddings.filter("vec_id IN (3, 2997)"), embeddings, 4, SMALL_TREE_SEARCH
    )
    assert [row[2] for row in collect_sorted_rows(neighbours)] == [
        0,
        6,
        9,
        12,
        0,
        3,
        6,
        9,
    ]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    nan, inf = float("nan"), float("inf")
    valid_rows = [(1, [1.0, 0.0]), (2, [-2.0, 1.0]), (2, [-2.0, 1.0]), (3, [0.5])]
    invalid_rows = enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -inf]], 4
    )
    embeddings = table(spark, [*valid_rows, *invalid_rows, (None, [9.0, 9.0])], SCHEMA)
    embeddings = embeddings.selectExpr("*", "1 AS leaf", "2 AS score", "NULL AS shard")
    expected = [(1, 1, 3, 0.5), (1, 2, 2, -2), (2, 1, 3, -1), (2, 2, 1, -2)]
    assert_rows(
        nearest_neighbours(embeddings, embeddings, 20),
        [*expected, (3, 1, 1, 0.5), (3, 2, 2, -1)],
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = table(spark, [(1, [1.0])], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    for queries, vectors in (
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
    ):
        assert nearest_neighbours(queries, vectors, 3).count() == 0


def test_traversal_visits_every_leaf_once():
    vectors = make_clustered_vectors(500)
    tree = KMeansTree(vectors, branching=4, leaf_size=10, seed=0)
    assert sorted(tree.best_bins(vectors[0])) == list(range(len(tree)))
    leaf_sizes = np.bincount(tree.leaves_of(vectors))
    assert (
        len(leaf_sizes) == len(tree)
        and 1 <= leaf_sizes.min()
        and leaf_sizes.max() <= 10
    )
