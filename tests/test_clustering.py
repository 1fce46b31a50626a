"""Test farthest-first traversal and the clustering algorithms built on it."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farfield.operators import (
    assignment,
    grid,
    kcenter,
    kcenter_budget,
    silhouettes,
    traversal,
)
from farfield.operators.kcenter_budget import kcenter_with_outlier_budget
from farfield.operators.kmeans import kmeans
from farfield.operators.novelty import NoveltyModel
from farfield.plans import staging
from tests.support import (
    assert_tables_equal,
    compute_optimal_radius,
    exact_silhouettes,
    get_executed_plan,
    pairwise_distances,
    create_points_df,
    collect_sorted_rows,
    reference_farthest_first,
    create_vectors_df,
)

SQUARE = [(0, 0), (1, 0), (10, 0), (0, 10), (10, 10), (5, 5)]


@pytest.fixture
def lattice():
    """Return integer grid points with many distance ties and a third of the points at the origin."""
    rng = np.random.default_rng(4)
    return rng.permutation(
        np.concatenate([rng.integers(-60, 60, (4000, 2)), np.zeros((2000, 2))])
    )


def force_multiple_passes(monkeypatch, points_per_task):
    monkeypatch.setattr(traversal, "TASK_POINTS", points_per_task)
    monkeypatch.setattr(traversal, "NOMINEES_PER_STEP", 4)


def test_traversal_breaks_ties_by_lowest_id_and_stops_at_zero_radius(spark):
    centers = collect_sorted_rows(
        traversal.farthest_first(create_points_df(spark, SQUARE * 2), 7),
        "rank",
        "id",
        "radius",
    )
    assert centers == [
        (1, 0, math.sqrt(200)),
        (2, 4, 10),
        (3, 2, 10),
        (4, 3, math.sqrt(50)),
        (5, 5, 1),
        (6, 1, 0),
    ]


@pytest.mark.parametrize("broadcast_proposals", [0, 100])
def test_multi_pass_traversal_matches_sequential_for_large_small_and_null_groups(
    spark, lattice, monkeypatch, broadcast_proposals
):
    force_multiple_passes(monkeypatch, 500)
    monkeypatch.setattr(traversal, "BROADCAST_PROPOSALS", broadcast_proposals)
    groups = {"small": range(100), "large": range(100, 4000), None: range(4000, 6000)}
    points_df = create_points_df(spark, lattice)
    points_df = points_df.withColumn(
        "part", F.when(F.col("id") < 100, "small").when(F.col("id") < 4000, "large")
    )
    centers = collect_sorted_rows(
        traversal.farthest_first(points_df.union(points_df), 9, by=["part"]),
        "part",
        "rank",
        "id",
        "radius",
    )
    for group_key, member_ids in groups.items():
        indices, radii = reference_farthest_first(lattice[member_ids], 9)
        assert [center[2:] for center in centers if center[0] == group_key] == list(
            zip(np.take(member_ids, indices), radii, strict=True)
        )


def test_seeded_traversal_is_deterministic_across_execution_paths_and_partitioning(
    spark, lattice, monkeypatch
):
    vectors_df = create_vectors_df(spark, np.column_stack([lattice, lattice[::-1]]))
    centers = collect_sorted_rows(
        traversal.farthest_first_until(vectors_df, 1.5, seed=5), "rank", "id", "radius"
    )
    assert centers[-1][2] <= centers[0][2] / 1.5 < centers[-2][2]
    assert centers[0][1] not in (
        0,
        traversal.farthest_first(vectors_df, 1, seed=6).first().id,
    )
    force_multiple_passes(monkeypatch, 500)
    assert (
        collect_sorted_rows(
            traversal.farthest_first_until(vectors_df.repartition(5), 1.5, seed=5),
            "rank",
            "id",
            "radius",
        )
        == centers
    )


@pytest.mark.parametrize("buckets", [1, 3, 50])
def test_radius_is_within_four_times_optimal(spark, buckets):
    coords = np.random.default_rng(buckets).normal(size=(16, 2))
    points_df = create_points_df(spark, coords, first_id=-8)
    assert kcenter.covering_radius(
        points_df, kcenter.kcenter_centers(points_df, 3, buckets)
    ) <= 4 * compute_optimal_radius(coords, 3)


def test_auto_radius_outliers_rejects_zero_radius(spark):
    with pytest.raises(ValueError, match="radius is 0"):
        kcenter.auto_radius_outliers(create_points_df(spark, [(2, 2)] * 5), 1, 3, 2)


def test_join_fallback_matches_broadcast_centers(spark, lattice, monkeypatch):
    points_df = create_points_df(spark, lattice)
    centers_df = create_points_df(spark, lattice[:90] + 0.5).withColumn(
        "layout_id", F.when(F.col("id") < 36, F.col("id") % 6)
    )

    def compute_results():
        return assignment.with_nearest_center(
            points_df, centers_df
        ), assignment.kcenter_radius(points_df, centers_df, ["layout_id"])

    broadcast_results = compute_results()
    monkeypatch.setattr(assignment, "SHIPPED_PLANAR_CENTERS", 50)
    for joined_df, expected_df in zip(
        compute_results(), broadcast_results, strict=True
    ):
        assert_tables_equal(joined_df.toArrow(), expected_df.toArrow())


def test_batched_vector_centers_match_single_broadcast(spark, lattice, monkeypatch):
    matrix = np.column_stack([lattice, lattice[::-1]])[:900]
    vectors_df = create_vectors_df(spark, matrix)
    centers_df = create_vectors_df(spark, matrix[:12].repeat(2, axis=0)[1:])

    def compute_results():
        results = assignment.with_nearest_center(
            vectors_df, centers_df
        ), assignment.kcenter_radius(vectors_df, centers_df)
        return [
            result_df.toArrow() for result_df in (*results, kmeans(vectors_df, 13, 1))
        ]

    broadcast_results = compute_results()
    monkeypatch.setattr(assignment, "SHIPPED_VECTOR_CENTERS", 12)
    for actual, expected in zip(compute_results(), broadcast_results, strict=True):
        assert_tables_equal(actual, expected)


def test_partitions_of_any_size_are_traversed_in_one_pass_without_a_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(traversal, "TASK_POINTS", 10_000)
    centers_df = traversal.farthest_first_per_partition(
        spark.range(0, 60_000, numPartitions=2).selectExpr("id", "id AS x", "0 AS y"), 2
    )
    assert collect_sorted_rows(centers_df, "id") == [
        (start + offset,) for start in range(0, 60_000, 10_000) for offset in (0, 9_999)
    ]
    assert "Exchange" not in get_executed_plan(centers_df)


@pytest.mark.parametrize(
    ("clusters", "members", "strays"), [(20, 200, 3_000), (600, 12, 500)]
)
def test_radius_is_near_ground_truth_with_many_outliers_or_centers(
    spark, clusters, members, strays
):
    rng = np.random.default_rng(clusters)
    true_centers = rng.uniform(-1e4, 1e4, (clusters, 2))
    inliers = true_centers.repeat(members, axis=0) + rng.uniform(
        -1, 1, (clusters * members, 2)
    )
    coords = rng.permutation(
        np.concatenate([inliers, rng.uniform(-1e6, 1e6, (strays, 2))])
    )
    report = collect_sorted_rows(
        kcenter_with_outlier_budget(create_points_df(spark, coords), clusters, strays),
        "role",
        "x",
        "y",
        "radius",
    )
    assert [row[0] for row in report] == ["center"] * clusters + ["uncovered"] * strays
    radius = np.sort(
        pairwise_distances(coords, [row[1:3] for row in report[:clusters]]).min(axis=1)
    )[-strays - 1]
    assert report[0][3] == radius <= 1.5 * math.sqrt(2)


def test_sampled_silhouettes_approximate_exact_values_over_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(silhouettes, "SHIPPED_VALUES", 3_000)
    rng = np.random.default_rng(7)
    cluster_points = rng.integers(0, 3, (5000, 1)) * 6 + rng.standard_t(3, (5000, 3))
    matrix = (
        np.concatenate(
            [
                [(0, 0, 0), (6, 6, 6), (12, 12, 12), (900, 0, 0)],
                cluster_points,
                np.zeros((1000, 3)),
            ]
        )
        + 1e8
    )
    centers_df = create_vectors_df(spark, matrix[:4]).withColumn(
        "rank", (F.col("id") + 1).cast("int")
    )
    _, labels, estimates = zip(
        *collect_sorted_rows(
            silhouettes.estimate_silhouettes(
                create_vectors_df(spark, matrix), centers_df, 1000
            )
        ),
        strict=True,
    )
    assert (
        list(labels) == pairwise_distances(matrix, matrix[:4]).argmin(axis=1).tolist()
    )
    assert (
        estimates == pytest.approx(exact_silhouettes(matrix, labels), abs=0.05)
        and estimates[3] == 0
    )


def test_outlier_budget_excludes_distant_points(spark):
    rng = np.random.default_rng(5)
    inliers = np.repeat([(0, 0), (100, 0), (0, 100)], 8, axis=0) + rng.normal(
        size=(24, 2)
    )
    coords = np.concatenate([[(1e4, 0), (0, -1e4)], inliers])
    report = collect_sorted_rows(
        kcenter_with_outlier_budget(create_points_df(spark, coords), 3, 2),
        "role",
        "id",
        "radius",
    )
    assert [point_id for role, point_id, _ in report if role == "uncovered"] == [0, 1]
    assert report[0][2] == compute_optimal_radius(coords, 3, uncovered=2)


def test_outlier_budget_above_point_count_gives_zero_radius(spark):
    report = collect_sorted_rows(
        kcenter_with_outlier_budget(create_points_df(spark, SQUARE), 2, 10),
        "role",
        "radius",
    )
    assert report == [("center", 0.0)] * 2 + [("uncovered", 0.0)] * 4


def test_reloaded_novelty_model_flags_held_out_anomalies(spark, tmp_path):
    rng = np.random.default_rng(6)
    inliers = rng.integers(0, 2, (1200, 1)) * 40 + rng.normal(size=(1200, 4))
    NoveltyModel.fit(create_vectors_df(spark, inliers[:900]), 6, 4).save(str(tmp_path))
    held_out_df = create_vectors_df(
        spark, np.concatenate([inliers[900:], inliers[:50] + 15])
    )
    flags = [
        flag
        for _, flag in collect_sorted_rows(
            NoveltyModel.load(spark, str(tmp_path)).score(held_out_df), "id", "is_novel"
        )
    ]
    assert sum(flags[:300]) <= 30 and all(flags[300:])


def test_disc_weight_partition_count_scales_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(staging, "TASK_ROWS", 1_000)
    weight_dfs = []
    original_sum_around = grid.sum_around
    monkeypatch.setattr(
        grid,
        "sum_around",
        lambda *args: weight_dfs.append(original_sum_around(*args)) or weight_dfs[-1],
    )
    points_df = create_points_df(
        spark, [(100 * i, 0) for i in range(1_000)] + [(500, 0)] * 9
    )
    assert collect_sorted_rows(
        kcenter_budget._select_weighted_centers(
            points_df, 1, 999, 1.0, np.array([1.0, 2.0])
        ),
        "id",
    ) == [(5,)]
    # Each of the 2,000 cells contributes to nine grid columns.
    assert weight_dfs[0].rdd.getNumPartitions() >= 18


def test_recenter_excludes_cluster_boundary_from_aggregation(spark):
    points_df = create_points_df(spark, [(0, 0), (5, 0), (10, 0)])
    cover = kcenter_budget._Cover(
        points_df.filter("id = 0").withColumn("rank", F.lit(1)), points_df, 10.0
    )
    recentered_df = kcenter_budget._recenter(points_df, cover, 1)
    assert collect_sorted_rows(recentered_df, "rank", "id", "reach") == [(1, 1, 5.0)]
    [aggregate] = [
        line
        for line in get_executed_plan(recentered_df).splitlines()
        if "partial_min" in line
    ]
    assert "rim#" not in aggregate
