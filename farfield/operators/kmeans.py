"""Lloyd's algorithm with farthest-first initialization, which MLlib's KMeans does not support from Python."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.functions.geometry import coordinates
from farfield.operators.assignment import with_nearest_center
from farfield.operators.traversal import farthest_first
from farfield.parameters import check_count
from farfield.plans.staging import materialize


def mean_coords(dims: int) -> Column:
    """Return an aggregate expression for the element-wise mean of ``coords`` vectors of length ``dims``."""
    return F.array(*(F.avg(F.col("coords")[axis]) for axis in range(dims))).cast(
        "array<double>"
    )


def kmeans(
    points: DataFrame, k: int, iterations: int, seed: int | None = None
) -> DataFrame:
    """Run k-means and return ``rank, centroid, members, mean_squared_distance`` for each cluster.

    Ties are broken by lowest rank, and an empty cluster keeps its previous center. The input is
    scanned once per iteration, so persist it first if it is expensive to compute.
    """
    check_count("k", k, 1)
    check_count("iterations", iterations)
    vectors = points.select("id", coordinates(points).alias("coords"))
    centers = materialize(farthest_first(vectors, k, seed).select("rank", "coords"))
    dims = centers.agg(F.max(F.size("coords"))).first()[0] or 0
    for _ in range(iterations + 1):
        by_cluster = with_nearest_center(vectors, centers, key="rank").groupBy(
            F.col("center").cast("int").alias("rank")
        )
        clusters = by_cluster.agg(
            mean_coords(dims).alias("mean"),
            F.count("*").alias("members"),
            F.avg(F.col("distance") * F.col("distance")).alias("mean_squared_distance"),
        )
        clusters = materialize(centers.join(clusters, "rank", "left"))
        if clusters.filter(F.col("mean") != F.col("coords")).isEmpty():
            break
        centers = clusters.select("rank", F.coalesce("mean", "coords").alias("coords"))
    return clusters.selectExpr(
        "rank",
        "coords AS centroid",
        "zeroifnull(members) AS members",
        "mean_squared_distance",
    )
