"""Test the nearest-neighbour join against brute force, using small blocks to force a multi-level search."""

import numpy as np
import pytest

from farfield.operators import isolation, nearest, tuning
from farfield.operators.neighbors import positions
from farfield.plans import joins, staging
from tests.support import (
    pairwise_distances,
    create_points_df,
    collect_sorted_rows,
    shuffles,
)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 20)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 4)
    monkeypatch.setattr(nearest, "SOURCES_AT_ONCE", 7)
    monkeypatch.setattr(nearest, "FAN_OUT", 4)
    monkeypatch.setattr(joins, "LANE_ROWS", 25)


@pytest.fixture
def places():
    """Return coordinates that cover nearest-neighbour edge cases.

    Includes a lattice around the origin with tied distances, duplicate points, a cluster
    smaller than the space-filling curve's resolution, and distant outliers.
    """
    rng = np.random.default_rng(2)
    tight_cluster = 50 + rng.uniform(0, 1e-10, (60, 2))
    outliers = np.concatenate(
        [rng.uniform(-1e5, 1e5, (60, 2)), [(1e9, -1e9), (-1e9, 1e9)]]
    )
    return rng.permutation(
        np.concatenate(
            [
                rng.integers(-12, 12, (400, 2)),
                np.ones((150, 2)),
                tight_cluster,
                outliers,
            ]
        )
    )


@pytest.mark.parametrize("rank", [2, 11, 45])
def test_kth_nearest_distance_matches_brute_force(spark, places, rank):
    kth_distances = np.sort(pairwise_distances(places, places))[:, rank - 1]
    actual = collect_sorted_rows(
        nearest.find_kth_nearest_neighbors(
            positions(create_points_df(spark, places)), rank
        ),
        "id",
        "gap",
    )
    assert actual == [
        (point_id, kth_distances[point_id])
        for point_id in sorted(np.unique(places, axis=0, return_index=True)[1])
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_nearest_targets_handles_distant_sources_and_breaks_ties_by_lowest_id(
    spark, places, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(3)
    distant_sources = rng.uniform(3e8, 4e8, (100, 2))
    sources = np.concatenate(
        [rng.integers(-30, 30, (200, 2)) / 2, distant_sources, [(9, 9)] * 60]
    )
    distances = pairwise_distances(sources, places)
    result_df = nearest.nearest_targets(
        create_points_df(spark, sources), create_points_df(spark, places)
    )
    assert collect_sorted_rows(result_df, "id", "near_id", "gap") == [
        (source_id, row.argmin(), row.min()) for source_id, row in enumerate(distances)
    ]


@pytest.mark.parametrize(
    ("neighbors", "count", "tried"),
    [(3, 5, 32), (3, 90, 1), (10, 20, 1), (44, 7, 2), (0, 4, 1)],
)
def test_pruning_dense_regions_preserves_most_isolated_points(
    spark, places, monkeypatch, neighbors, count, tried
):
    monkeypatch.setattr(nearest, "TRIED_PER_WANTED", tried)
    kth_distances = np.sort(pairwise_distances(places, places))[:, neighbors]
    result_df = isolation.most_isolated_points(
        create_points_df(spark, places), neighbors, count
    )
    expected = [
        (rank, point_id, kth_distances[point_id])
        for rank, point_id in enumerate(
            np.argsort(-kth_distances, kind="stable")[:count], 1
        )
    ]
    assert collect_sorted_rows(result_df, "rank", "id", "isolation") == expected


def test_too_few_points_yield_no_isolation_scores_or_inliers(spark):
    points_df = create_points_df(spark, [(0, 0), (0, 0), (9, 9)])
    assert isolation.most_isolated_points(points_df, 3, 10).isEmpty()
    assert collect_sorted_rows(
        isolation.distance_for_outlier_share(points_df, 3, [10])
    ) == [(10, 3, None)]
    assert collect_sorted_rows(isolation.nearest_inliers(points_df, 1.0, 3)) == [
        (point_id, None, None) for point_id in range(3)
    ]


def test_duplicate_points_have_zero_neighbor_distance(spark):
    points_df = create_points_df(spark, [(0, 0)] * 9 + [(3, 4)])
    assert collect_sorted_rows(
        isolation.distance_for_outlier_share(points_df, 3, [9, 10])
    ) == [(9, 10, 5.0), (10, 10, 0.0)]
    assert collect_sorted_rows(
        isolation.most_isolated_points(points_df, 3, 3), "rank", "id"
    ) == [(1, 9), (2, 0), (3, 1)]


def test_local_outlier_factors_across_blocks(spark, places):
    first_ids = np.sort(np.unique(places, axis=0, return_index=True)[1])
    distances = pairwise_distances(places[first_ids], places[first_ids])
    knn_indices = np.argsort(distances, axis=1, kind="stable")[:, 1:8]
    knn_distances = np.take_along_axis(distances, knn_indices, axis=1)
    mean_reachability = np.maximum(knn_distances, knn_distances[knn_indices, -1]).mean(
        axis=1
    )
    scores = np.column_stack(
        [
            knn_distances[:, -1],
            (mean_reachability[:, None] / mean_reachability[knn_indices]).mean(axis=1),
        ]
    )
    actual = np.array(
        collect_sorted_rows(
            isolation.local_outlier_factors(create_points_df(spark, places), 7)
        )
    )
    assert actual[:, 1:] == pytest.approx(
        scores[pairwise_distances(places, places[first_ids]).argmin(axis=1)], rel=1e-12
    )


@pytest.fixture
def patch(monkeypatch):
    """Return 40 nearby points on a power-of-two lattice, so translated copies have identical distances."""
    monkeypatch.undo()
    return np.random.default_rng(4).integers(0, 2**16, (40, 2)) / 2**13


def create_translated_copies_df(spark, coords, num_copies):
    return create_points_df(
        spark,
        np.concatenate([coords + (1024 * i + 500, 500) for i in range(num_copies)]),
    )


def test_local_outlier_factors_do_not_shuffle_one_row_per_neighbor(spark, patch):
    distances = pairwise_distances(patch, patch)
    knn_indices = np.argsort(distances, axis=1, kind="stable")[:, 1:21]
    knn_distances = np.sort(distances)[:, 1:21]
    mean_reachability = np.maximum(knn_distances, knn_distances[knn_indices, -1]).mean(
        axis=1
    )
    with shuffles(spark) as shuffle_metrics:
        actual = np.array(
            collect_sorted_rows(
                isolation.local_outlier_factors(
                    create_translated_copies_df(spark, patch, 500), 20
                )
            )
        )
    assert actual[:, 2] == pytest.approx(
        np.tile(
            (mean_reachability[:, None] / mean_reachability[knn_indices]).mean(axis=1),
            500,
        ),
        rel=1e-12,
    )
    assert shuffle_metrics.bytes < 250 * len(actual)


def test_parameter_sweep_counts_are_exact_across_blocks(spark, places):
    distances = pairwise_distances(places, places)
    radii = [1.0, 5.0, 3e4]
    limits = [0, 4, 30]
    sweep_df = tuning.outlier_parameter_sweep(
        create_points_df(spark, places), radii, limits
    )
    expected = [
        (d, m, ((distances <= d).sum(axis=1) <= m).sum()) for d in radii for m in limits
    ]
    assert collect_sorted_rows(sweep_df, "d", "m", "exact_outliers") == expected


def test_parameter_sweep_does_not_reshuffle_points_per_distance(spark, patch):
    distances = pairwise_distances(patch, patch)
    radii = [4.0, 5.0, 6.0, 7.0]
    with shuffles(spark) as shuffle_metrics:
        sweep_df = tuning.outlier_parameter_sweep(
            create_translated_copies_df(spark, patch, 100), radii, [25]
        )
        actual = collect_sorted_rows(sweep_df, "d", "exact_outliers")
    assert actual == [
        (d, 100 * ((distances <= d).sum(axis=1) <= 25).sum()) for d in radii
    ]
    assert shuffle_metrics.rows < 12 * 100 * len(patch)
