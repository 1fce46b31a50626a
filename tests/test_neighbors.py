"""Test neighbour counts and outliers against brute force on the sparse and dense code paths."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farfield.operators import (
    crowds,
    density,
    grid,
    neighbors,
    outliers,
    vector_neighbors,
)
from farfield.plans import joins, staging
from tests.support import (
    pairwise_distances,
    label_connected_components,
    create_points_df,
    collect_sorted_rows,
    shuffles,
    create_vectors_df,
)

SAMPLE_POINTS = [
    (0.25, 0.25),
    (0.5, 0.5),
    (0.5, 0.5),
    (1.5, 0.5),
    (3.5, 0.5),
    (-1.5, 0.5),
    (10.5, 10.5),
    (-8.5, -0.5),
]


@pytest.fixture
def crowd():
    """Return skewed coordinates with a third of the points in one tile.

    The rest are duplicate points, a lattice with pairs exactly 5 apart, and scattered points.
    """
    rng = np.random.default_rng(1)
    lattice = rng.integers(0, 40, (200, 2)) + 40
    groups = [
        rng.uniform(-3, 3, (300, 2)),
        np.full((100, 2), 7.0),
        lattice,
        rng.uniform(-40, 40, (300, 2)),
    ]
    return rng.permutation(np.concatenate(groups))


@pytest.fixture(params=["broadcast", "shuffle"])
def low_limits(request, monkeypatch):
    """Lower the size thresholds so small inputs exercise the code paths for large inputs."""
    monkeypatch.setattr(neighbors, "CROWDED_TILE", 40)
    monkeypatch.setattr(crowds, "FAN_OUT", 4)
    monkeypatch.setattr(joins, "LANE_ROWS", 30)
    monkeypatch.setattr(vector_neighbors, "SPARSE_TILE", 20)
    monkeypatch.setattr(vector_neighbors, "PART_VECTORS", 16)
    monkeypatch.setattr(vector_neighbors, "VISITED_PARTS", 8)
    monkeypatch.setattr(vector_neighbors, "SHIPPED_VALUES", 4_000)
    monkeypatch.setattr(vector_neighbors, "BLOCK_VECTORS", 16)
    if request.param == "shuffle":
        monkeypatch.setattr(staging, "BROADCAST_ROWS", 0)


def test_grid_classification_and_top_outliers_on_small_input(spark):
    points_df = create_points_df(spark, SAMPLE_POINTS)
    distance = math.sqrt(8)
    assert collect_sorted_rows(
        grid.classify_points(points_df, distance, 3),
        "id",
        "i",
        "j",
        "size",
        "n3",
        "n7",
        "label",
    ) == [
        (0, 0, 0, 3, 4, 6, "inlier"),
        (1, 0, 0, 3, 4, 6, "inlier"),
        (2, 0, 0, 3, 4, 6, "inlier"),
        (3, 1, 0, 1, 4, 6, "inlier"),
        (4, 3, 0, 1, 1, 5, "uncertain"),
        (5, -2, 0, 1, 1, 5, "uncertain"),
        (6, 10, 10, 1, 1, 1, "outlier"),
        (7, -9, -1, 1, 1, 1, "outlier"),
    ]
    ranked_df = outliers.top_outliers(points_df, distance, 3, count=100)
    assert collect_sorted_rows(ranked_df, "rank", "id", "neighbors", "outliers") == [
        (1, 6, 1, 3),
        (2, 7, 1, 3),
        (3, 4, 2, 3),
    ]
    assert outliers.top_outliers(points_df, distance, 3, count=0).isEmpty()


def test_neighborhood_includes_boundary_and_point_itself(spark):
    for pair_df in (
        create_points_df(spark, [(0, 0), (3, 4)]),
        create_vectors_df(spark, [(0, 0, 0), (3, 0, 4)]),
    ):
        assert collect_sorted_rows(
            outliers.exact_outliers(pair_df, 5.0, 2), "id", "neighbors"
        ) == [(0, 2), (1, 2)]
        assert outliers.exact_outliers(pair_df, 5.0, 1).isEmpty()


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    steps=st.lists(
        st.tuples(st.integers(-9, 9), st.integers(-9, 9)), min_size=20, max_size=90
    ),
    unit=st.sampled_from([0.1, 1.0, 1e-6, 1e7]),
    limit=st.integers(0, 12),
)
def test_block_counts_bound_exact_count_at_any_scale(spark, steps, unit, limit):
    coords = np.array(steps) * unit
    distance = 5 * unit
    points_df = create_points_df(spark, coords)
    counts = (pairwise_distances(coords, coords) <= distance).sum(axis=1)
    actual = collect_sorted_rows(
        outliers.exact_outliers(points_df, distance, limit), "id", "neighbors"
    )
    assert actual == [
        (point_id, count) for point_id, count in enumerate(counts) if count <= limit
    ]
    block_counts = collect_sorted_rows(
        grid.classify_points(points_df, distance, limit), "id", "n3", "n7"
    )
    assert len(block_counts) == len(coords) and all(
        n3 <= counts[point_id] <= n7 for point_id, n3, n7 in block_counts
    )


def test_neighbor_counts_in_dense_tiles(spark, crowd, low_limits):
    points_df = create_points_df(spark, crowd)
    probes = np.concatenate([crowd[::3] + 0.5, [(1e6, 1e6)]])
    counts = (pairwise_distances(crowd, crowd) <= 5).sum(axis=1)
    assert collect_sorted_rows(neighbors.neighbor_counts(points_df, 5.0)) == list(
        enumerate(counts)
    )
    probe_counts_df = neighbors.probe_neighbor_counts(
        create_points_df(spark, probes), points_df, 5.0
    )
    assert collect_sorted_rows(probe_counts_df, "id", "neighbors") == list(
        enumerate(1 + (pairwise_distances(probes, crowd) <= 5).sum(axis=1))
    )


def test_uses_dense_join_when_limit_is_too_high_for_pruning(spark, crowd, monkeypatch):
    monkeypatch.setattr(neighbors, "CROWDED_TILE", 40)
    monkeypatch.delattr(outliers, "outliers_of_sparse_cells")
    counts = (pairwise_distances(crowd, crowd) <= 5).sum(axis=1)
    actual = collect_sorted_rows(
        outliers.exact_outliers(create_points_df(spark, crowd), 5.0, 270),
        "id",
        "neighbors",
    )
    assert actual == [
        (point_id, count) for point_id, count in enumerate(counts) if count <= 270
    ]


def test_close_position_pairs_in_dense_tiles(spark, crowd, low_limits):
    coords, first_ids, weights = np.unique(
        crowd, axis=0, return_index=True, return_counts=True
    )
    distances = pairwise_distances(coords, coords)
    close_pairs = zip(
        *np.nonzero((distances <= 2) & (first_ids[:, None] < first_ids)), strict=True
    )
    expected = sorted(
        (first_ids[a], first_ids[b], distances[a, b], weights[a] * weights[b])
        for a, b in close_pairs
    )
    assert (
        collect_sorted_rows(
            neighbors.close_position_pairs(create_points_df(spark, crowd), 2.0)
        )
        == expected
    )


def test_density_clusters_in_dense_tiles(spark, crowd, low_limits):
    adjacency = pairwise_distances(crowd, crowd) <= 4
    is_core = adjacency.sum(axis=1) > 5
    component_ids = label_connected_components(
        (adjacency & is_core & is_core[:, None]) | np.eye(len(crowd), dtype=bool)
    )
    expected = []
    for point_id, is_core_neighbor in enumerate(adjacency & is_core):
        point_type = (
            "core"
            if is_core[point_id]
            else "border" if is_core_neighbor.any() else "noise"
        )
        expected.append(
            (point_id, point_type, min(component_ids[is_core_neighbor], default=None))
        )
    assert (
        collect_sorted_rows(
            density.density_clusters(create_points_df(spark, crowd), 4.0, 5)
        )
        == expected
    )


@pytest.mark.parametrize(("dims", "distance"), [(3, 3.0), (20, 7.0)])
def test_vectors_in_sparse_and_dense_tiles(spark, low_limits, dims, distance):
    """Integer coordinates put many pairs exactly at the radius; matrix products lose precision far from the origin."""
    rng = np.random.default_rng(dims)
    centers = np.repeat(rng.integers(-300, 300, (25, dims)), [300, *[6] * 24], axis=0)
    matrix = (
        np.concatenate(
            [centers + rng.integers(0, 5, centers.shape), np.zeros((80, dims))]
        )
        + 1e8
    )
    vectors_df = create_vectors_df(spark, matrix)
    counts = (pairwise_distances(matrix, matrix) <= distance).sum(axis=1)
    assert collect_sorted_rows(neighbors.neighbor_counts(vectors_df, distance)) == list(
        enumerate(counts)
    )
    actual = collect_sorted_rows(
        outliers.exact_outliers(vectors_df, distance, 9), "id", "neighbors"
    )
    assert actual == [
        (vector_id, count) for vector_id, count in enumerate(counts) if count <= 9
    ]


@pytest.mark.parametrize(
    ("distance", "limit"),
    [(0, 1), (-1.0, 1), (math.nan, 1), (math.inf, 1), (1.0, -1), (1.0, 1.5)],
)
def test_rejects_invalid_distance_or_limit(spark, distance, limit):
    for operator in (outliers.exact_outliers, grid.approx_outlier_summary):
        with pytest.raises(ValueError, match="must be"):
            operator(create_points_df(spark, SAMPLE_POINTS), distance, limit)


def test_dense_join_emits_one_row_per_position_and_block(spark, monkeypatch):
    joined_dfs = []
    original_join = neighbors.crowd_join
    monkeypatch.setattr(
        neighbors,
        "crowd_join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    coords = np.random.default_rng(9).uniform(0, 8, (4500, 2))
    counts = (pairwise_distances(coords, coords) <= 4).sum(axis=1)
    assert collect_sorted_rows(
        neighbors.neighbor_counts(create_points_df(spark, coords), 4.0)
    ) == list(enumerate(counts))
    assert joined_dfs[0].count() <= 2 * len(coords)


def test_neighbor_counts_shuffle_sources_once_and_limit_target_replication(spark):
    coords = np.random.default_rng(10).integers(-4000, 4000, (3000, 2)) / 32
    with shuffles(spark) as shuffle_metrics:
        actual = collect_sorted_rows(
            neighbors.neighbor_counts(create_points_df(spark, coords), 5.0)
        )
    assert actual == list(
        enumerate((pairwise_distances(coords, coords) <= 5).sum(axis=1))
    )
    assert shuffle_metrics.rows < 5 * len(coords)


def test_neighbor_counts_handle_duplicates_nulls_and_nan_at_region_corner(
    spark, low_limits
):
    origin_rows = [(1, 0.0, 0.0), (1, 0.0, 0.0), (None, -0.0, 0.0)]
    boundary_rows = [(1, -3.0, -4.0), (None, 3.0, -4.0), (2, -3.0, 4.0)]
    invalid_rows = [(3, None, 0.0), (4, None, 0.0), (5, math.nan, 0.0)]
    points_df = staging.create_literal_df(
        spark,
        origin_rows + boundary_rows + invalid_rows,
        "id bigint, x double, y double",
    )
    assert collect_sorted_rows(neighbors.neighbor_counts(points_df, 5.0)) == [
        (1, 4),
        (1, 6),
        (1, 6),
        (2, 4),
        (None, 4),
        (None, 6),
    ]
    assert neighbors.neighbor_counts(points_df.limit(0), 5.0).isEmpty()


def test_status_changes_limits_rows_per_task_with_duplicates_and_dense_tile(
    spark, crowd, monkeypatch
):
    monkeypatch.setattr(staging, "TASK_ROWS", 400)
    monkeypatch.setattr(neighbors, "LANE_ROWS", 30)
    monkeypatch.setattr(joins, "LANE_ROWS", 30)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shifted_coords = crowd + 6 * (np.arange(len(crowd)) % 7 == 0)[:, None]
    old_status, new_status = (
        np.where(
            (pairwise_distances(coords, coords) <= 5).sum(axis=1) <= 6,
            "outlier",
            "inlier",
        )
        for coords in (crowd, shifted_coords)
    )
    with shuffles(spark) as shuffle_metrics:
        actual = collect_sorted_rows(
            outliers.status_changes(
                create_points_df(session, crowd),
                create_points_df(session, shifted_coords),
                5.0,
                6,
            )
        )
    assert actual == [
        (point_id, old_status[point_id], new_status[point_id])
        for point_id in np.flatnonzero(old_status != new_status)
    ]
    assert shuffle_metrics.rows_per_task <= 400
