"""Estimate silhouette scores: how much better each vector fits its own cluster than the next best one.

A vector's mean distance to a cluster is its distance to the cluster's centroid plus a correction,
to which each member contributes at most its own distance from the centroid. Members are sampled in
proportion to that distance, so the relative error is about ``1 / sqrt(sample_size)`` regardless of
cluster shape (based on Altieri et al. 2021). A cluster is skipped if the distance to its centroid
exceeds an upper bound on the mean distance to another cluster.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.functions.arrays import distances, to_matrix
from farfield.functions.draws import uniform
from farfield.functions.geometry import coordinates, length
from farfield.operators.kcenter import assign_to_centers
from farfield.operators.kmeans import mean_coords
from farfield.parameters import DEFAULT_SEED, check_count
from farfield.plans.staging import (
    materialize,
    materialize_and_count,
    hint_join_strategy,
)

SHIPPED_VALUES = 1 << 22
PAIRS_PER_BATCH = 1 << 17


class _ClusterSample(NamedTuple):
    """Sampled cluster members, stored as ``offsets`` from the centroid with ``weights`` for estimating means."""

    rank: int
    centroid: np.ndarray
    variance: float
    offsets: np.ndarray
    weights: np.ndarray

    def mean_distances(self, matrix: np.ndarray) -> np.ndarray:
        means = distances(matrix, self.centroid)
        squared_norms = (self.offsets**2).sum(axis=1)
        batch_size = PAIRS_PER_BATCH // (len(self.offsets) + 1) + 1
        for rows in (
            slice(start, start + batch_size)
            for start in range(0, len(matrix), batch_size)
        ):
            squared_distances = (
                (self.centroid - matrix[rows]) @ (2 * self.offsets.T)
                + squared_norms
                + means[rows, None] ** 2
            )
            means[rows] += (
                np.sqrt(np.abs(squared_distances)) @ self.weights
                - means[rows] * self.weights.sum()
            )
        return means


def estimate_silhouettes(
    points: DataFrame,
    centers: DataFrame,
    sample_size: int = 8_192,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``id, center_id, est_silhouette`` for each point or vector, assigned to its nearest ranked center.

    About ``sample_size`` members are sampled per cluster. The silhouette is 0 for singleton
    clusters, and for all rows if there is only one cluster.
    """
    check_count("sample_size", sample_size, 1)
    members = materialize(
        assign_to_centers(points, centers).withColumn("coords", coordinates(points))
    )
    dims = centers.agg(F.max(F.size(coordinates(centers)))).first()[0] or 1
    centroids = members.groupBy("center_rank").agg(
        F.count("*").alias("size"), mean_coords(dims).alias("centroid")
    )
    centroids, num_clusters = materialize_and_count(centroids)

    distance = length(
        *(F.col("coords")[axis] - F.col("centroid")[axis] for axis in range(dims))
    )
    by_cluster = members.join(
        hint_join_strategy(centroids, num_clusters), "center_rank"
    ).groupBy(*centroids.columns)
    clusters = materialize(
        by_cluster.agg(
            F.avg(distance).alias("mean_reach"),
            F.avg(distance * distance).alias("variance"),
        )
    )
    members = members.join(hint_join_strategy(clusters, num_clusters), "center_rank")
    probability = F.least(
        F.zeroifnull(
            F.try_divide(sample_size * distance, F.col("size") * F.col("mean_reach"))
        ),
        F.lit(1.0),
    )
    sample = members.select("center_rank", "id", "coords", probability.alias("chance"))
    sample = sample.filter(uniform(seed, "silhouette", "id") < F.col("chance"))

    own_mean = F.col("own")
    other_mean = F.col("other")
    clusters_per_pass = SHIPPED_VALUES // (sample_size * dims) + 1
    rows = members.selectExpr(
        "id",
        "center_id",
        "center_rank",
        "size",
        "coords",
        "NULL AS own",
        "NULL AS other",
    )
    for first_rank in range(
        1, (clusters.agg(F.max("center_rank")).first()[0] or 1) + 1, clusters_per_pass
    ):
        in_pass = F.col("center_rank").between(
            first_rank, first_rank + clusters_per_pass - 1
        )
        scored = rows.withColumn(
            "found",
            _mean_cluster_distances(
                clusters.filter(in_pass).toArrow(), sample.filter(in_pass).toArrow()
            ),
        )
        min_distances = {
            name: F.least(name, f"found.{name}") for name in ("own", "other")
        }
        rows = materialize(scored.withColumns(min_distances).drop("found"))
    intra_cluster_mean = F.try_divide(own_mean * F.col("size"), F.col("size") - 1)
    silhouette = F.zeroifnull(
        F.try_divide(
            other_mean - intra_cluster_mean, F.greatest(other_mean, intra_cluster_mean)
        )
    )
    return rows.select("id", "center_id", silhouette.alias("est_silhouette"))


def _mean_cluster_distances(summaries: pa.Table, sample: pa.Table) -> Column:
    """Return each row's mean distance to its ``own`` cluster and the nearest ``other``, among the given clusters."""
    clusters = [
        _build_cluster_sample(summary, sample) for summary in summaries.to_pylist()
    ]

    @F.arrow_udf("own double, other double")
    def estimate_mean_distances(coords: pa.Array, ranks: pa.Array) -> pa.Array:
        matrix = to_matrix(coords)
        ranks = ranks.to_numpy()
        own_means, other_means, upper_bounds = np.full((3, len(matrix)), np.inf)
        for cluster in clusters:
            root_mean_square = np.sqrt(
                distances(matrix, cluster.centroid) ** 2 + cluster.variance
            )
            np.minimum(
                upper_bounds,
                root_mean_square,
                out=upper_bounds,
                where=ranks != cluster.rank,
            )
        for cluster in clusters:
            is_member = ranks == cluster.rank
            is_candidate = ~is_member & (
                distances(matrix, cluster.centroid) <= upper_bounds
            )
            own_means[is_member] = cluster.mean_distances(matrix[is_member])
            other_means[is_candidate] = np.minimum(
                other_means[is_candidate], cluster.mean_distances(matrix[is_candidate])
            )
        fields = [
            pa.array(means.clip(0), mask=np.isinf(means))
            for means in (own_means, other_means)
        ]
        return pa.StructArray.from_arrays(fields, ["own", "other"])

    return estimate_mean_distances("coords", "center_rank")


def _build_cluster_sample(summary: dict, sample: pa.Table) -> _ClusterSample:
    """Build a cluster's sample, scaling the weights to match the known mean distance from the centroid."""
    rank = summary["center_rank"]
    centroid = np.array(summary["centroid"])
    members = sample.filter(pc.field("center_rank") == rank).sort_by("id")
    offsets = to_matrix(members["coords"]).reshape(-1, len(centroid)) - centroid
    weights = 1 / members["chance"].to_numpy()
    weights *= summary["mean_reach"] / (
        weights @ np.linalg.norm(offsets, axis=1) or 1.0
    )
    return _ClusterSample(rank, centroid, summary["variance"], offsets, weights)
