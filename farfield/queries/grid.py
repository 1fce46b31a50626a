"""Grid-based approximate neighbour and outlier queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.functions.geometry import is_valid_point
from farfield.functions.parsing import parse_json_number, evaluate_once
from farfield.operators import grid, outliers
from farfield.queries.standard import DISTANCE, TOP_K, MAX_NEIGHBORS
from farfield.sources import tables
from farfield.sources.tables import Folder


def assign_cells(
    spark: SparkSession, folder: Folder, distance: float = DISTANCE
) -> DataFrame:
    """Assign each point to a grid cell."""
    return grid.assign_cells(tables.points(spark, folder), distance).withColumnRenamed(
        "id", "point_id"
    )


def cell_counts(
    spark: SparkSession, folder: Folder, distance: float = DISTANCE
) -> DataFrame:
    """Count the points in each non-empty cell."""
    return grid.cell_counts(tables.points(spark, folder), distance)


def cell_neighborhoods(
    spark: SparkSession, folder: Folder, distance: float = DISTANCE
) -> DataFrame:
    """Count the points in each non-empty cell and in its 3x3 and 7x7 neighbourhoods."""
    return grid.cell_neighborhoods(cell_counts(spark, folder, distance))


def smallest_cells(
    spark: SparkSession, folder: Folder, distance: float = DISTANCE, k: int = TOP_K
) -> DataFrame:
    """Return the ``k`` non-empty cells with the fewest points."""
    return grid.smallest_cells(cell_counts(spark, folder, distance), k).select(
        "rank", "i", "j", "size"
    )


def classify_points(
    spark: SparkSession,
    folder: Folder,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Return each point's cell and grid label: outlier, inlier or uncertain."""
    labelled_df = grid.classify_points(
        tables.points(spark, folder), distance, max_neighbors
    )
    return labelled_df.selectExpr("id AS point_id", "i", "j", "label")


def approx_outlier_summary(
    spark: SparkSession,
    folder: Folder,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Count sure outliers and uncertain points."""
    return grid.approx_outlier_summary(
        tables.points(spark, folder), distance, max_neighbors
    )


def event_outlier_summary(
    spark: SparkSession,
    folder: Folder,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Count sure outliers and uncertain points among events, using ``value`` as x and JSON property ``k`` as y."""
    events = tables.read_table(spark, folder, "events")
    points = events.select(
        F.col("value").alias("x"),
        evaluate_once(parse_json_number(F.col("props"), "k")).alias("y"),
    )
    return grid.approx_outlier_summary(
        points.filter(is_valid_point()), distance, max_neighbors
    )


def daily_set_outlier_summary(
    spark: SparkSession,
    folder: Folder,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Count sure outliers and uncertain points per point set and observation date."""
    points = tables.points(spark, folder, "set_id", "observed_at").dropna(
        subset=["set_id", "observed_at"]
    )
    dated_df = points.withColumn("observed_day", F.col("observed_at").cast("date"))
    return grid.approx_outlier_summary(
        dated_df, distance, max_neighbors, ["set_id", "observed_day"]
    ).drop("cells")


def grid_exact_agreement(
    spark: SparkSession,
    folder: Folder,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Count the exact outliers for each grid label."""
    return outliers.grid_exact_agreement(
        tables.points(spark, folder), distance, max_neighbors
    )


def frequent_cells(
    spark: SparkSession, folder: Folder, phi: float = 0.002, side: float = 5_000.0
) -> DataFrame:
    """Find hotspots: coarse grid cells containing at least a fraction ``phi`` of all points."""
    return grid.frequent_cells(tables.points(spark, folder), side, phi)


def approx_neighbor_counts(
    spark: SparkSession, folder: Folder, distance: float = 2_000.0
) -> DataFrame:
    """Estimate each point's neighbour count when ``distance`` is too large for exact counting."""
    estimates = grid.approx_neighbor_counts(
        tables.points(spark, folder), distance, tolerance=0.2
    )
    return estimates.withColumnRenamed("id", "point_id")
