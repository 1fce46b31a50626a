"""Coreset-based k-center clustering and the analyses built on it.

Farthest-first traversal runs on each bucket independently, then on the union of the selected points.
The resulting radius is at most four times the optimum for ``k`` centers. A row's bucket is its id
modulo ``buckets``, so results do not depend on how the input is partitioned.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.operators import grid
from farfield.operators.assignment import kcenter_radius, with_nearest_center
from farfield.operators.outliers import mark_outliers
from farfield.operators.traversal import farthest_first
from farfield.parameters import check_count
from farfield.plans.staging import broadcast_if_small, create_literal_df, materialize


def kcenter_coreset(
    points: DataFrame, k: int, buckets: int, seed: int | None = None
) -> DataFrame:
    """Select up to ``k`` points per ``bucket``, with their ``rank`` within it. Tolerates duplicate rows."""
    check_count("buckets", buckets, 1)
    bucketed = points.withColumn("bucket", F.pmod("id", F.lit(buckets)).cast("int"))
    return farthest_first(bucketed, k, seed, ["bucket"]).drop("radius")


def kcenter_centers(
    points: DataFrame, k: int, buckets: int, seed: int | None = None
) -> DataFrame:
    """Return ``rank, id`` and coordinates for up to ``k`` centers. Tolerates duplicate rows."""
    coreset = kcenter_coreset(points, k, buckets, seed)
    return materialize(
        farthest_first(coreset, k, seed, largest_group=k * buckets).drop("radius")
    )


def covering_radius(points: DataFrame, centers: DataFrame) -> float | None:
    """Return the maximum distance from a point to its nearest center, or None if either input is empty."""
    return with_nearest_center(points, centers).agg(F.max("distance")).first()[0]


def with_radius(centers: DataFrame, points: DataFrame) -> DataFrame:
    """Add the overall covering ``radius`` to every center."""
    return centers.withColumn(
        "radius", F.lit(covering_radius(points, centers)).cast("double")
    )


def radius_as_distance(radius: float | None) -> float:
    """Convert a clustering radius to an outlier distance, using an arbitrary default for empty input."""
    if radius == 0:
        raise ValueError(
            "the clustering radius is 0, so it cannot size a grid: use fewer centers than positions"
        )
    return 1.0 if radius is None else radius


def auto_radius_outliers(
    points: DataFrame, max_neighbors: int, k: int, buckets: int, seed: int | None = None
) -> DataFrame:
    """Return the grid outlier summary, using the clustering ``radius`` as the outlier distance."""
    check_count("max_neighbors", max_neighbors)
    points = materialize(points)
    radius = covering_radius(points, kcenter_centers(points, k, buckets, seed))
    summary = grid.approx_outlier_summary(
        points, radius_as_distance(radius), max_neighbors
    )
    return summary.select(F.lit(radius).cast("double").alias("radius"), "*")


def auto_radius_outlier_points(
    points: DataFrame, max_neighbors: int, k: int, buckets: int, seed: int | None = None
) -> DataFrame:
    """Return ``id, label, n3, n7, radius`` for the outlier and uncertain points of :func:`auto_radius_outliers`."""
    check_count("max_neighbors", max_neighbors)
    points = materialize(points)
    radius = radius_as_distance(
        covering_radius(points, kcenter_centers(points, k, buckets, seed))
    )
    binned_points = grid.assign_cells(points, radius)
    cells = grid.cell_neighborhoods(grid.count_cells(binned_points)).withColumn(
        "label", grid.grid_label(max_neighbors)
    )
    flagged = broadcast_if_small(cells.filter(F.col("label") != grid.INLIER))
    return binned_points.join(flagged, ["i", "j"]).select(
        "id", "label", "n3", "n7", F.lit(radius).alias("radius")
    )


def assign_to_centers(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add ``center_id, center_rank, distance`` for the nearest center, breaking ties by lowest rank."""
    center_ids = centers.select(
        F.col("rank").alias("center_rank"), F.col("id").alias("center_id")
    )
    assigned = with_nearest_center(points, centers, key="rank").withColumn(
        "center_rank", F.col("center").cast("int")
    )
    with_center_id = assigned.join(
        broadcast_if_small(center_ids), "center_rank", "left"
    )
    return with_center_id.select(
        *points.columns, "center_id", "center_rank", "distance"
    )


def cluster_profile(
    points: DataFrame, centers: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return ``rank, center_id, points, radius, mean_distance, outliers`` for each cluster."""
    members = assign_to_centers(mark_outliers(points, distance, max_neighbors), centers)
    return members.groupBy(F.col("center_rank").alias("rank"), "center_id").agg(
        F.count("*").alias("points"),
        F.max("distance").alias("radius"),
        F.avg("distance").alias("mean_distance"),
        F.count_if("is_outlier").alias("outliers"),
    )


def kcenter_after_outlier_removal(
    points: DataFrame,
    distance: float,
    max_neighbors: int,
    k: int,
    buckets: int,
    seed: int | None = None,
) -> DataFrame:
    """Cluster only the inliers and return their centers, their ``radius`` and the ``removed`` outlier count."""
    marked = materialize(mark_outliers(points, distance, max_neighbors))
    inliers = marked.filter("not is_outlier")
    outlier_count = F.lit(marked.filter("is_outlier").count()).cast("bigint")
    return with_radius(
        kcenter_centers(inliers, k, buckets, seed).withColumn("removed", outlier_count),
        inliers,
    )


def kcenter_parameter_sweep(
    points: DataFrame,
    center_counts: Sequence[int],
    bucket_counts: Sequence[int],
    seed: int | None = None,
) -> DataFrame:
    """Return ``k, l, coreset_size, radius`` for each pair of center and bucket counts. Tolerates duplicate rows.

    A shorter traversal is a prefix of a longer one, so each bucket is traversed only once.
    """
    param_grid = sorted(set(product(center_counts, bucket_counts)))
    for k, buckets in param_grid:
        check_count("k", k, 1)
        check_count("buckets", buckets, 1)
    max_k = max(center_counts)
    is_in_prefix = F.col("rank") <= F.col("k")
    bucketed = points.withColumn("l", F.explode(F.lit(sorted(set(bucket_counts)))))
    candidates = farthest_first(
        bucketed.withColumn("bucket", F.pmod("id", "l")), max_k, seed, ["l", "bucket"]
    )
    coresets = materialize(
        candidates.withColumn("k", F.explode(F.lit(sorted(set(center_counts))))).filter(
            is_in_prefix
        )
    )
    centers = farthest_first(
        coresets, max_k, seed, ["k", "l"], max_k * max(bucket_counts)
    ).filter(is_in_prefix)
    return (
        create_literal_df(points.sparkSession, param_grid, "k int, l int")
        .join(coresets.groupBy("k", "l").count(), ["k", "l"], "left")
        .join(kcenter_radius(points, centers, ["k", "l"]), ["k", "l"], "left")
        .select("k", "l", F.zeroifnull("count").alias("coreset_size"), "radius")
    )
