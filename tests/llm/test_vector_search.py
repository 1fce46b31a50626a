"""Test nearest-neighbor vector search against a brute-force reference."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from farfield.llm import vector_search
from farfield.llm.projected_tree import (
    TopNeighbors,
    Projection,
    Vectors,
    search,
    kd_tree_order,
)
from farfield.llm.vector_search import VectorIndex
from farfield.plans.staging import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows


def create_embeddings_df(spark, rows):
    return create_literal_df(
        spark, list(rows), "vec_id bigint, embedding array<double>"
    )


def assert_valid_neighbors(rows, matrix, every, k):
    """Assert that ``query_id, rank, vec_id, score`` rows have exact, descending scores and at least 97% recall."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert [row[:2] for row in rows] == list(
        product(range(0, len(matrix), every), range(1, k + 1))
    )
    true_positives = 0
    for offset in range(0, len(rows), k):
        (query_id, *_), _, neighbor_ids, scores = zip(
            *rows[offset : offset + k], strict=True
        )
        similarities = unit_vectors @ unit_vectors[query_id]
        assert query_id not in neighbor_ids and scores == pytest.approx(
            similarities[list(neighbor_ids)], abs=1e-12
        )
        assert list(scores) == sorted(scores, reverse=True)
        true_positives += np.count_nonzero(
            np.array(scores) >= np.sort(similarities)[-k - 1] - 1e-12
        )
    assert true_positives >= 0.97 * len(rows)


def test_stopping_threshold_matches_chi_square_quantile():
    assert [
        Projection(2, 0.95).stretch(),
        Projection(16, 0.99).stretch(),
    ] == pytest.approx([5.991, 32.0], abs=0.011)


def test_search_prunes_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(10)
    projection = Projection()
    matrix = rng.normal(size=(50, 32)).repeat(100, axis=0) + rng.normal(
        0, 0.1, (5000, 32)
    )
    vectors = Vectors(np.arange(5000), matrix, projection.apply(matrix))
    tree = vectors.take(kd_tree_order(vectors.points))
    queries = vectors.take(slice(None, None, 50))
    top_neighbors = TopNeighbors(
        np.zeros((100, 5), np.int64), np.full((100, 5), -np.inf)
    )
    assert search(tree, queries, top_neighbors, projection.stretch()) < 0.1 * 100 * 5000
    assert (top_neighbors.ids // 100 == queries.ids[:, None] // 100).all()


def test_recall_across_shards_and_query_blocks_with_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VALUES", 48 * 700)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK_VALUES", 5000)
    matrix = np.random.default_rng(11).normal(size=(3000, 48))
    matrix[::3] = matrix[0]
    vectors_df = with_conflicting_columns(
        create_embeddings_df(spark, enumerate(matrix.tolist()))
    )
    actual = collect_sorted_rows(
        VectorIndex.build(vectors_df).nearest(
            vectors_df.filter(F.col("vec_id") % 20 == 0), 5
        )
    )
    assert_valid_neighbors(actual, matrix, 20, 5)
    assert [row[2] for row in actual if row[0] == 60] == [0, 3, 6, 9, 12]


def test_handles_invalid_vectors_duplicate_ids_mixed_dimensions_and_empty_input(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [(1, [1e300, 0.0]), (2, [-1e-300]), (2, [5.0]), (3, [3.0, 0.0, 4.0])]
    vectors_df = create_embeddings_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_embeddings, 10)]
    )
    index = VectorIndex.build(vectors_df)
    empty_df = create_embeddings_df(spark, [])
    expected = [
        (1, 1, 3, 0.6),
        (1, 2, 2, -1.0),
        (2, 1, 3, -0.6),
        (2, 2, 1, -1.0),
        (3, 1, 1, 0.6),
        (3, 2, 2, -0.6),
    ]
    assert collect_sorted_rows(index.nearest(vectors_df, 5)) == [
        pytest.approx(row) for row in expected
    ]
    assert (
        collect_sorted_rows(index.nearest(empty_df, 5))
        == collect_sorted_rows(VectorIndex.build(empty_df).nearest(vectors_df, 5))
        == []
    )


def test_index_round_trip_preserves_projection_and_results(spark, tmp_path):
    vectors_df = create_embeddings_df(
        spark, enumerate(np.random.default_rng(12).normal(size=(100, 12)).tolist())
    )
    index = VectorIndex.build(vectors_df, Projection(dims=6, confidence=0.95, seed=3))
    index.save(str(tmp_path))
    loaded_index = VectorIndex.load(spark, str(tmp_path))
    assert loaded_index.projection == index.projection
    assert collect_sorted_rows(
        loaded_index.nearest(vectors_df, 3)
    ) == collect_sorted_rows(index.nearest(vectors_df, 3))
