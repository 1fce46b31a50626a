"""Exact neighbour and outlier queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.jobs.run_queues import run_outlier_requests
from farfield.operators import (
    density,
    isolation,
    neighbors,
    outliers,
    point_sets,
    tuning,
)
from farfield.parameters import DEFAULT_SEED
from farfield.plans.staging import materialize, scratch_folder
from farfield.queries.standard import (
    DISTANCE,
    HOLD_OUT_EVERY,
    TOP_K,
    MAX_NEIGHBORS,
    CANDIDATE_DISTANCES,
)
from farfield.sources import tables
from farfield.sources.sinks import write_result
from farfield.sources.tables import Folder


def point_count(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count the valid points."""
    return point_sets.point_count(tables.points(spark, folder))


def point_set_profile(spark: SparkSession, folder: Folder) -> DataFrame:
    """Profile each point set's size, data quality and bounding box to guide parameter selection."""
    raw_points = tables.read_table(spark, folder, "plane_points").withColumnRenamed(
        "point_id", "id"
    )
    return point_sets.profile_points(raw_points, ["set_id"])


def neighbor_counts(
    spark: SparkSession, folder: Folder, distance: float = DISTANCE
) -> DataFrame:
    """Return the exact number of points within ``distance`` of each point."""
    return neighbors.neighbor_counts(
        tables.points(spark, folder), distance
    ).withColumnRenamed("id", "point_id")


def exact_outliers(
    spark: SparkSession,
    folder: Folder,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Return points with at most ``max_neighbors`` neighbours within ``distance``."""
    outliers_df = outliers.exact_outliers(
        tables.points(spark, folder), distance, max_neighbors
    )
    return outliers_df.withColumnRenamed("id", "point_id")


def top_outliers(
    spark: SparkSession,
    folder: Folder,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
    k: int = TOP_K,
) -> DataFrame:
    """Return the ``k`` outliers with the fewest neighbours, treating all point sets as one dataset."""
    ranked_df = outliers.top_outliers(
        tables.points(spark, folder), distance, max_neighbors, k
    )
    return ranked_df.selectExpr(
        "rank", "id AS point_id", "x", "y", "neighbors", "outliers"
    )


def top_outliers_per_set(
    spark: SparkSession,
    folder: Folder,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
    k: int = TOP_K,
) -> DataFrame:
    """Return the ``k`` outliers with the fewest neighbours per point set, evaluating each set independently."""
    points = tables.points(spark, folder, "set_id").filter(F.col("set_id").isNotNull())
    ranked_df = outliers.top_outliers(points, distance, max_neighbors, k, ["set_id"])
    return ranked_df.selectExpr(
        "set_id",
        "rank",
        "id AS point_id",
        "x",
        "y",
        "neighbors",
        "outliers AS set_outliers",
    )


def close_position_pairs(
    spark: SparkSession, folder: Folder, distance: float = 1.005
) -> DataFrame:
    """Return a weighted edge list of distinct positions within ``distance`` of each other."""
    return neighbors.close_position_pairs(tables.points(spark, folder), distance)


def vector_neighbor_counts(
    spark: SparkSession, folder: Folder, distance: float = DISTANCE
) -> DataFrame:
    """Return the exact number of vectors within ``distance`` of each 8-dimensional vector."""
    return neighbors.neighbor_counts(
        tables.read_vector_points(spark, folder), distance
    ).withColumnRenamed("id", "vector_id")


def vector_exact_outliers(
    spark: SparkSession,
    folder: Folder,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Return 8-dimensional vectors with at most ``max_neighbors`` neighbours within ``distance``."""
    outliers_df = outliers.exact_outliers(
        tables.read_vector_points(spark, folder), distance, max_neighbors
    )
    return outliers_df.selectExpr("id AS vector_id", "neighbors")


def embedding_top_outliers(
    spark: SparkSession,
    folder: Folder,
    distance: float = 1.18,
    max_neighbors: int = MAX_NEIGHBORS,
    k: int = 100,
) -> DataFrame:
    """Return the ``k`` outlier embeddings with the fewest neighbours."""
    ranked_df = outliers.top_outliers(
        tables.read_embeddings(spark, folder), distance, max_neighbors, k
    )
    return ranked_df.selectExpr("rank", "id AS vec_id", "neighbors", "outliers")


def probe_outlier_scores(
    spark: SparkSession,
    folder: Folder,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Flag probes that would be outliers if added individually to the reference points."""
    scored_df = neighbors.probe_neighbor_counts(
        tables.read_probes(spark, folder), tables.points(spark, folder), distance
    )
    is_outlier = F.col("neighbors") <= max_neighbors
    return scored_df.select(
        F.col("id").alias("probe_id"), "neighbors", is_outlier.alias("is_outlier")
    )


def outlier_parameter_sweep(
    spark: SparkSession,
    folder: Folder,
    distances: Sequence[float] = CANDIDATE_DISTANCES,
    neighbor_limits: Sequence[int] = (3, 10, 25),
) -> DataFrame:
    """Compute exact and grid-based outlier counts for each combination of distance and neighbour limit."""
    return tuning.outlier_parameter_sweep(
        tables.points(spark, folder), distances, neighbor_limits
    ).drop("points")


def outlier_threshold_tuning(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    distances: Sequence[float] = CANDIDATE_DISTANCES,
    neighbor_limits: Sequence[int] = (1, 3, 10, 25),
) -> DataFrame:
    """Tune both thresholds on labelled probes, evaluate on a holdout set, and save the selected pair as ``chosen``."""
    probes = tables.read_probes(spark, folder, "is_anomaly")
    points = tables.points(spark, folder)
    is_holdout = F.col("id") % HOLD_OUT_EVERY == 0
    scores = materialize(
        tuning.tune_thresholds(probes, points, distances, neighbor_limits, is_holdout)
    )
    write_result(
        scores.filter("chosen").drop("chosen"),
        output or scratch_folder(spark, "tuning"),
        "chosen",
        "json",
    )
    return scores


def outlier_run_batch(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Validate and run the queue of outlier requests."""
    runs = tables.read_table(spark, folder, "outlier_runs")
    points = tables.points(spark, folder, "set_id")
    return run_outlier_requests(
        runs, points, output or scratch_folder(spark, "outlier-runs")
    )


def most_isolated_points(
    spark: SparkSession,
    folder: Folder,
    max_neighbors: int = MAX_NEIGHBORS,
    k: int = 100,
) -> DataFrame:
    """Return the ``k`` points that remain outliers at the largest distance thresholds."""
    ranked_df = isolation.most_isolated_points(
        tables.points(spark, folder), max_neighbors, k
    )
    return ranked_df.selectExpr("rank", "id AS point_id", "x", "y", "isolation")


def local_outlier_factors(
    spark: SparkSession, folder: Folder, max_neighbors: int = MAX_NEIGHBORS
) -> DataFrame:
    """Compute each point's local outlier factor (LOF), for data where no single distance threshold fits."""
    scores = isolation.local_outlier_factors(
        tables.points(spark, folder), max_neighbors
    )
    return scores.withColumnRenamed("id", "point_id")


def distance_for_outlier_share(
    spark: SparkSession, folder: Folder, max_neighbors: int = MAX_NEIGHBORS
) -> DataFrame:
    """Find the distance thresholds at which at most 3%, 5%, 10% and 20% of points are outliers."""
    return isolation.distance_for_outlier_share(
        tables.points(spark, folder), max_neighbors, (3, 5, 10, 20)
    )


def outlier_nearest_inlier(
    spark: SparkSession,
    folder: Folder,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Return each outlier's nearest inlier and the distance to it."""
    nearest_inliers_df = isolation.nearest_inliers(
        tables.points(spark, folder), distance, max_neighbors
    )
    return nearest_inliers_df.withColumnRenamed("id", "point_id")


def sampled_outlier_share(
    spark: SparkSession,
    folder: Folder,
    seed: int = DEFAULT_SEED,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
    sample_size: int = 5_000,
) -> DataFrame:
    """Estimate the outlier fraction from a uniform sample, counting neighbours in the full dataset."""
    return outliers.sampled_outlier_share(
        tables.points(spark, folder), distance, max_neighbors, sample_size, seed
    )


def outlier_status_changes(
    spark: SparkSession,
    folder: Folder,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Return points that are inserted, are deleted or change outlier status when corrections are applied."""
    before = tables.points(spark, folder)
    after = point_sets.apply_changes(before, tables.read_changes(spark, folder))
    return outliers.status_changes(
        before, after, distance, max_neighbors
    ).withColumnRenamed("id", "point_id")


def density_clusters(
    spark: SparkSession,
    folder: Folder,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Cluster points by density (DBSCAN), labelling inliers as core points and outliers as border or noise."""
    clusters = density.density_clusters(
        tables.points(spark, folder), distance, max_neighbors
    )
    return clusters.withColumnRenamed("id", "point_id")


def outlier_groups(
    spark: SparkSession,
    folder: Folder,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Group nearby outliers into connected components so that each group is reviewed once."""
    return density.outlier_groups(tables.points(spark, folder), distance, max_neighbors)
