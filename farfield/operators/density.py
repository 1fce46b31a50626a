"""Density-based clustering using connected components of points within a distance threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.geometry import grid_index
from farfield.operators.neighbors import distance_join, positions, tile_join
from farfield.operators.outliers import exact_outliers, assign_fine_cells, mark_outliers
from farfield.plans.components import connected_components
from farfield.plans.joins import join_results_by_key
from farfield.plans.staging import materialize

REGION_LINKS = 128


def _components_from_pairs(pairs: DataFrame, distance: float) -> DataFrame:
    """Return connected components as ``node, component``, using the pairs from a distance join as edges."""
    region = F.xxhash64(
        *(grid_index(F.col(axis), distance * REGION_LINKS) for axis in "xy")
    )
    edges = pairs.filter(F.col("id") > F.col("near_id")).groupBy(
        F.col("id").alias("a"), F.col("near_id").alias("b")
    )
    return connected_components(edges.agg(F.min(region).alias("locality")))


def outlier_groups(points: DataFrame, distance: float, max_neighbors: int) -> DataFrame:
    """Return the ``group_id`` (lowest id), ``size`` and bounding box of each connected component of outliers."""
    locations = materialize(positions(exact_outliers(points, distance, max_neighbors)))
    components = _components_from_pairs(
        tile_join(locations, locations, distance), distance
    ).withColumnRenamed("node", "id")
    return (
        locations.join(components, "id", "left")
        .groupBy(F.coalesce("component", "id").alias("group_id"))
        .agg(
            F.sum("weight").alias("size"),
            F.min("x").alias("min_x"),
            F.max("x").alias("max_x"),
            F.min("y").alias("min_y"),
            F.max("y").alias("max_y"),
        )
    )


def density_clusters(
    points: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return the DBSCAN assignment of every point as ``id, kind, cluster_id``.

    Inliers are ``core`` points, and each cluster is identified by its lowest core id. An outlier within
    ``distance`` of a core point is a ``border`` point and takes the lowest neighboring cluster id.
    All other points are ``noise``.

    Core points in the same fine grid cell are all connected, so the graph has one node per cell.
    """
    flagged = materialize(
        mark_outliers(points.select("id", "x", "y"), distance, max_neighbors)
    )
    outliers = flagged.filter("is_outlier").drop("is_outlier")
    core = assign_fine_cells(flagged.filter("not is_outlier"), distance)
    cells = core.groupBy("i", "j").agg(
        F.count("*").alias("size"), F.min("id").alias("node")
    )
    core = materialize(
        join_results_by_key(core, cells, ["i", "j"], cells, "size").select(
            "id", "x", "y", "node", "size"
        )
    )

    core_locations = materialize(positions(core.withColumn("id", F.col("node"))))
    components = _components_from_pairs(
        distance_join(core_locations, core_locations, distance, merge=True), distance
    )
    nodes = core.filter(F.col("id") == F.col("node")).select("node", "size")
    clusters = nodes.join(components, "node", "left").withColumn(
        "cluster_id", F.coalesce("component", "node")
    )
    clusters = materialize(clusters.drop("component"))

    border_edges = (
        tile_join(outliers, core_locations, distance)
        .select("id", F.col("near_id").alias("node"))
        .distinct()
    )
    border_points = (
        border_edges.join(clusters, "node")
        .groupBy("id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    kind = F.when(F.col("cluster_id").isNull(), "noise").otherwise("border")
    labeled_outliers = outliers.join(border_points, "id", "left").select(
        "id", kind.alias("kind"), "cluster_id"
    )
    labeled_core = join_results_by_key(
        core.select("id", "node"), clusters, ["node"], nodes, "size"
    )
    return labeled_core.select(
        "id", F.lit("core").alias("kind"), "cluster_id"
    ).unionByName(labeled_outliers)
