"""Brute-force checks of the guarantees of point analyses that have no exact reference SQL."""

import math

import numpy as np
import pytest

from farfield.queries import catalog, clustering, files, grid, outliers, streams
from farfield.queries.files_sql import READ_POINTS
from farfield.queries.frequent_sql import ITEM_COUNTS
from farfield.queries.outliers_sql import (
    EXACT_OUTLIERS,
    LEAST_DISTANCE_FOR_OUTLIER_SHARE,
)
from farfield.queries.shared_sql import (
    POINTS,
    VECTORS,
    cell_neighborhoods_sql,
    neighbor_counts_sql,
    grid_totals_sql,
)
from tests.support import (
    exact_silhouettes,
    pairwise_distances,
    reference_farthest_first,
)


@pytest.fixture
def points(dataset):
    return {
        point_id: (x, y)
        for point_id, x, y in dataset.rows(f"SELECT id, x, y FROM {POINTS} ORDER BY id")
    }


@pytest.fixture
def vectors(dataset):
    return dict(dataset.rows(f"SELECT id, coords FROM {VECTORS} ORDER BY id"))


def assert_cover_radius_bounded(coords, centers, k):
    """Assert that the centers are distinct and a 4-approximation, and return their covering radius.

    Half the radius of a sequential farthest-first traversal is a lower bound for any ``k`` centers.
    """
    assert (
        len(set(map(tuple, centers)))
        == len(centers)
        == min(k, len(set(map(tuple, coords))))
    )
    radius = pairwise_distances(coords, centers).min(axis=1).max()
    assert radius <= 4 * reference_farthest_first(coords, k)[1][-1] / 2
    return radius


@pytest.mark.runs([files.kcenter_outlier_job])
def test_kcenter_outlier_job_is_exact_given_its_centers(rows_from, dataset):
    coords = dataset.rows(READ_POINTS)
    report = rows_from(files.kcenter_outlier_job)
    assert [row[0] for row in report] == list(range(1, min(50, len(coords)) + 1))
    if coords:
        centers = [row[1:3] for row in report]
        radius = assert_cover_radius_bounded(coords, centers, 50)
        assert set(centers) <= set(coords)
        cells_sql = cell_neighborhoods_sql(f"({READ_POINTS})", f"'{radius}'::DOUBLE")
        [(outlier_count, uncertain_count)] = dataset.rows(
            f"SELECT {grid_totals_sql()} FROM {cells_sql}"
        )
        assert {row[3:] for row in report} == {
            (len(coords), radius, outlier_count, uncertain_count)
        }


@pytest.mark.runs([streams.stream_kcenter])
def test_streaming_centers_cover_all_points_in_farthest_first_order(rows_from, points):
    report = rows_from(streams.stream_kcenter)
    assert [row[0] for row in report] == list(range(1, min(20, len(points)) + 1))
    if points:
        centers = [row[2:4] for row in report]
        assert centers == [points[row[1]] for row in report]
        assert {row[4:] for row in report} == {
            (
                len(points),
                assert_cover_radius_bounded(list(points.values()), centers, 20),
            )
        }
        assert reference_farthest_first(centers, 20)[0] == list(range(20))


@pytest.mark.runs([clustering.kcenter_with_outlier_budget])
def test_outlier_budget_excludes_farthest_points_and_improves_on_baseline(
    rows_from, points
):
    report = rows_from(clustering.kcenter_with_outlier_budget)
    assert len(report) == min(120, len(points))
    if points:
        coords = np.array(list(points.values()))
        assert all(points[point_id] == (x, y) for _, _, point_id, x, y, _, _ in report)
        centers = [row[3:5] for row in report if row[0] == "center"]
        distances = np.sort(pairwise_distances(coords, centers).min(axis=1))[::-1]
        assert [row[5] for row in report if row[0] == "uncovered"] == distances[
            :100
        ].tolist()
        assert {row[6] for row in report} == {distances[100]}
        baseline_centers = coords[reference_farthest_first(coords, 20)[0]]
        assert (
            distances[100]
            < np.sort(pairwise_distances(coords, baseline_centers).min(axis=1))[-101]
        )


@pytest.mark.runs([clustering.kcenter_novelty_model])
def test_novelty_model_is_exact_given_its_centers(rows_from, vectors):
    scores = rows_from(clustering.kcenter_novelty_model)
    assert [row[0] for row in scores] == list(vectors)
    if vectors:
        training_mask = np.array([vector_id % 5 != 0 for vector_id in vectors])
        center_ids = sorted({row[2] for row in scores})
        assert all(center_id % 5 for center_id in center_ids)
        matrix = np.array(list(vectors.values()))
        centers = [vectors[center_id] for center_id in center_ids]
        assert_cover_radius_bounded(matrix[training_mask], centers, 20)
        distances = pairwise_distances(matrix, centers)
        threshold = np.quantile(
            distances.min(axis=1)[training_mask], 0.95, method="inverted_cdf"
        )
        assert [row[1:] for row in scores] == [
            (
                is_training,
                center_ids[row.argmin()],
                row.min(),
                threshold,
                row.min() > threshold,
            )
            for is_training, row in zip(training_mask, distances, strict=True)
        ]


@pytest.mark.runs([clustering.kmeans_from_farthest_first])
def test_kmeans_matches_lloyds_algorithm(rows_from, vectors):
    clusters = rows_from(clustering.kmeans_from_farthest_first)
    assert len(clusters) == min(12, len(vectors))
    if vectors:
        matrix = np.array(list(vectors.values()))
        centers = matrix[reference_farthest_first(matrix, 12)[0]]
        for _ in range(10):
            labels = pairwise_distances(matrix, centers).argmin(axis=1)
            for label in set(labels):
                centers[label] = matrix[labels == label].mean(axis=0)
        distances = pairwise_distances(matrix, centers)
        for rank, centroid, cluster_size, mse in clusters:
            member_distances = distances[distances.argmin(axis=1) == rank - 1, rank - 1]
            assert centroid == pytest.approx(
                centers[rank - 1].tolist(), rel=1e-9, abs=1e-9
            )
            assert cluster_size == len(member_distances)
            assert mse == (
                pytest.approx((member_distances**2).mean(), rel=1e-9)
                if cluster_size
                else None
            )


@pytest.mark.runs([clustering.cluster_silhouettes])
def test_silhouettes_are_within_tolerance_of_exact_scores(rows_from, vectors):
    scores = rows_from(clustering.cluster_silhouettes)
    assert [row[0] for row in scores] == list(vectors)
    if vectors:
        ids = list(vectors)
        matrix = np.array(list(vectors.values()))
        center_indices = reference_farthest_first(matrix, 20)[0]
        labels = pairwise_distances(matrix, matrix[center_indices]).argmin(axis=1)
        assert [row[1] for row in scores] == [
            ids[center_indices[label]] for label in labels
        ]
        assert [row[2] for row in scores] == pytest.approx(
            exact_silhouettes(matrix, labels), abs=0.01
        )


@pytest.mark.runs([catalog.configured_analysis_job])
def test_analyses_run_by_name_use_configured_input_and_settings(rows_from, dataset):
    islands_sql = POINTS.replace("plane_points", "island_points")
    neighbor_rows = dataset.rows(
        f"SELECT id, neighbors, x, y FROM {neighbor_counts_sql(islands_sql, '4.005::DOUBLE')} ORDER BY id"
    )
    counts = dict(dataset.rows(ITEM_COUNTS))
    center_indices = (
        reference_farthest_first([row[2:] for row in neighbor_rows], 12)[0]
        if neighbor_rows
        else []
    )
    min_freq = sum(counts.values()) * 0.0007
    assert rows_from(catalog.configured_analysis_job) == sorted(
        [
            ("farthest_first_centers", neighbor_rows[index][0], rank)
            for rank, index in enumerate(center_indices, 1)
        ]
        + [
            ("frequent_items", item, freq)
            for item, freq in counts.items()
            if freq >= min_freq
        ]
        + [("neighbor_counts", *row[:2]) for row in neighbor_rows]
        + [("outlier_free_export", row[0], None) for row in neighbor_rows if row[1] > 6]
    )


@pytest.mark.runs([grid.approx_neighbor_counts])
def test_approx_neighbor_counts_are_bounded_by_exact_counts_at_nearby_distances(
    rows_from, dataset, points
):
    estimates = dict(rows_from(grid.approx_neighbor_counts))
    lower_bounds, upper_bounds = (
        dict(
            dataset.rows(f"SELECT id, neighbors FROM {neighbor_counts_sql(POINTS, d)}")
        )
        for d in ("1600", "2400")
    )
    assert estimates.keys() == points.keys()
    assert all(
        lower_bounds[point_id] <= estimate <= upper_bounds[point_id]
        for point_id, estimate in estimates.items()
    )
    assert len(
        {(points[point_id], estimate) for point_id, estimate in estimates.items()}
    ) == len(set(points.values()))


@pytest.mark.runs([outliers.sampled_outlier_share])
def test_sampled_outlier_share_is_within_tolerance_of_exact_share(
    rows_from, dataset, points
):
    [(total, sample_size, outlier_count, share)] = rows_from(
        outliers.sampled_outlier_share
    )
    assert (total, sample_size, share) == (
        len(points),
        min(5000, len(points)),
        outlier_count / sample_size if points else None,
    )
    if points:
        exact_share = len(dataset.rows(EXACT_OUTLIERS)) / total
        assert abs(share - exact_share) <= (
            5 * math.sqrt(exact_share * (1 - exact_share) / sample_size)
            if sample_size < total
            else 0
        )


@pytest.mark.runs([outliers.distance_for_outlier_share])
def test_distance_for_outlier_share_is_tight_upper_bound_on_minimum(rows_from, dataset):
    actual_rows = rows_from(outliers.distance_for_outlier_share)
    for actual, exact in zip(
        actual_rows, sorted(dataset.rows(LEAST_DISTANCE_FOR_OUTLIER_SHARE)), strict=True
    ):
        assert actual == exact or (
            actual[:2] == exact[:2] and exact[2] <= actual[2] <= exact[2] * 1.005
        )
