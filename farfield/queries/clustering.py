"""Clustering analyses. Farthest-first traversals start at the lowest ID, or at a random point if given a ``seed``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farfield.operators import assignment, kcenter, kcenter_budget, traversal
from farfield.operators.kmeans import kmeans
from farfield.operators.novelty import NoveltyModel
from farfield.operators.silhouettes import estimate_silhouettes
from farfield.parameters import DEFAULT_SEED
from farfield.plans.staging import materialize, scratch_folder
from farfield.queries.standard import (
    NUM_BUCKETS,
    NUM_CENTERS,
    DISTANCE,
    NUM_FINE_CENTERS,
    HOLD_OUT_EVERY,
    MAX_NEIGHBORS,
)
from farfield.sources import tables
from farfield.sources.tables import Folder


def farthest_first_centers(
    spark: SparkSession, folder: Folder, seed: int | None = None, k: int = NUM_CENTERS
) -> DataFrame:
    """Select centers by farthest-first traversal of all points, with the covering radius after each selection."""
    centers = traversal.farthest_first(
        tables.read_delivered_points(spark, folder), k, seed
    )
    return centers.withColumnRenamed("id", "point_id")


def centers_for_target_radius(
    spark: SparkSession, folder: Folder, seed: int | None = None, shrink: float = 10
) -> DataFrame:
    """Select centers until the covering radius is at most the first center's radius divided by ``shrink``."""
    centers = traversal.farthest_first_until(
        tables.read_delivered_points(spark, folder), shrink, seed
    )
    return centers.withColumnRenamed("id", "point_id")


def kcenter_per_set(
    spark: SparkSession, folder: Folder, seed: int | None = None, k: int = 8
) -> DataFrame:
    """Select up to ``k`` centers independently for each point set."""
    points = tables.read_delivered_points(spark, folder, "set_id").filter(
        F.col("set_id").isNotNull()
    )
    centers = traversal.farthest_first(points, k, seed, ["set_id"]).withColumnRenamed(
        "id", "point_id"
    )
    return centers.withColumn(
        "set_radius", F.min("radius").over(Window.partitionBy("set_id"))
    ).drop("radius")


def kcenter_coreset(
    spark: SparkSession,
    folder: Folder,
    seed: int | None = None,
    k: int = NUM_CENTERS,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Build a coreset of up to ``k`` representative points per bucket."""
    coreset = kcenter.kcenter_coreset(
        tables.read_delivered_points(spark, folder), k, buckets, seed
    )
    return coreset.withColumnRenamed("id", "point_id")


def kcenter_centers(
    spark: SparkSession,
    folder: Folder,
    seed: int | None = None,
    k: int = NUM_CENTERS,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Select centers from the coreset and compute their covering radius over all points."""
    points = tables.read_delivered_points(spark, folder)
    centers = kcenter.kcenter_centers(points, k, buckets, seed)
    return kcenter.with_radius(centers, points).withColumnRenamed("id", "point_id")


def kcenter_parameter_sweep(
    spark: SparkSession,
    folder: Folder,
    seed: int | None = None,
    center_counts: Sequence[int] = (10, 25, 50),
    bucket_counts: Sequence[int] = (16, 64, 256),
) -> DataFrame:
    """Compute the covering radius for each combination of center count and bucket count."""
    return kcenter.kcenter_parameter_sweep(
        tables.read_delivered_points(spark, folder), center_counts, bucket_counts, seed
    )


def nearest_center(spark: SparkSession, folder: Folder) -> DataFrame:
    """Assign each point to its nearest site across all layouts."""
    assigned = assignment.with_nearest_center(
        tables.points(spark, folder), tables.read_sites(spark, folder)
    )
    return assigned.selectExpr("id AS point_id", "center AS site_id", "distance")


def kcenter_radius(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute the covering radius of each site layout over all points."""
    coverage = assignment.kcenter_radius(
        tables.points(spark, folder), tables.read_sites(spark, folder), ["layout_id"]
    )
    return coverage.withColumnsRenamed(
        {"centers": "sites", "farthest_id": "farthest_point_id"}
    )


def auto_radius_outliers(
    spark: SparkSession,
    folder: Folder,
    seed: int | None = None,
    max_neighbors: int = MAX_NEIGHBORS,
    k: int = NUM_FINE_CENTERS,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Count sure and uncertain outliers, using the clustering radius as the distance threshold."""
    return kcenter.auto_radius_outliers(
        tables.points(spark, folder), max_neighbors, k, buckets, seed
    )


def auto_radius_outlier_points(
    spark: SparkSession,
    folder: Folder,
    seed: int | None = None,
    max_neighbors: int = MAX_NEIGHBORS,
    k: int = NUM_FINE_CENTERS,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Return the sure and uncertain outliers, using the clustering radius as the distance threshold."""
    outliers = kcenter.auto_radius_outlier_points(
        tables.points(spark, folder), max_neighbors, k, buckets, seed
    )
    return outliers.withColumnRenamed("id", "point_id")


def center_cluster_profile(
    spark: SparkSession,
    folder: Folder,
    seed: int | None = None,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
    k: int = NUM_CENTERS,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Compute the size, spread and exact outlier count of each cluster."""
    centers = kcenter.kcenter_centers(
        tables.read_delivered_points(spark, folder), k, buckets, seed
    )
    return kcenter.cluster_profile(
        tables.points(spark, folder), centers, distance, max_neighbors
    )


def kcenter_after_outlier_removal(
    spark: SparkSession,
    folder: Folder,
    seed: int | None = None,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
    k: int = NUM_CENTERS,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Remove the exact outliers, then select centers from the remaining points."""
    points = tables.points(spark, folder)
    centers = kcenter.kcenter_after_outlier_removal(
        points, distance, max_neighbors, k, buckets, seed
    )
    return centers.withColumnRenamed("id", "point_id")


def kcenter_with_outlier_budget(
    spark: SparkSession, folder: Folder, budget: int = 100, k: int = NUM_CENTERS
) -> DataFrame:
    """Jointly select centers and outliers to reduce the covering radius of the remaining points."""
    solution = kcenter_budget.kcenter_with_outlier_budget(
        tables.points(spark, folder), k, budget
    )
    return solution.withColumnRenamed("id", "point_id")


def vector_kcenter_assignment(
    spark: SparkSession,
    folder: Folder,
    seed: int | None = None,
    k: int = NUM_CENTERS,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Assign each 8-dimensional vector to its nearest cluster center."""
    vectors = tables.read_vector_points(spark, folder)
    assigned = kcenter.assign_to_centers(
        vectors, kcenter.kcenter_centers(vectors, k, buckets, seed)
    )
    return assigned.drop("coords").withColumnRenamed("id", "vector_id")


def cluster_silhouettes(
    spark: SparkSession, folder: Folder, seed: int = DEFAULT_SEED, k: int = NUM_CENTERS
) -> DataFrame:
    """Estimate the silhouette coefficient of each vector. The seed only affects sampling."""
    vectors = tables.read_vector_points(spark, folder)
    centers = materialize(traversal.farthest_first(vectors, k))
    return estimate_silhouettes(vectors, centers, seed=seed).withColumnRenamed(
        "id", "vector_id"
    )


def kcenter_novelty_model(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    seed: int | None = None,
    k: int = NUM_CENTERS,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Fit a novelty model on the training vectors and save it, then reload it and score all vectors."""
    output = output or scratch_folder(spark, "novelty")
    vectors = tables.read_vector_points(spark, folder).withColumn(
        "is_training", F.col("id") % HOLD_OUT_EVERY != 0
    )
    NoveltyModel.fit(vectors.filter("is_training"), k, buckets, seed=seed).save(output)
    return (
        NoveltyModel.load(spark, output)
        .score(vectors)
        .drop("coords")
        .withColumnRenamed("id", "vector_id")
    )


def kmeans_from_farthest_first(
    spark: SparkSession, folder: Folder, seed: int | None = None, k: int = 12
) -> DataFrame:
    """Compute k-means centroids of the vectors, favoring a small average distance over a small radius."""
    return kmeans(tables.read_vector_points(spark, folder), k, iterations=10, seed=seed)
