"""Jobs that read or write files."""

from pyspark.sql import DataFrame, SparkSession

from farfield.jobs import point_files
from farfield.jobs.kcenter_outliers import cluster_and_count_outliers
from farfield.jobs.outlier_detection import detect_outliers
from farfield.plans.staging import scratch_folder
from farfield.queries.standard import DISTANCE, NUM_FINE_CENTERS, TOP_K, MAX_NEIGHBORS
from farfield.sources import tables, text
from farfield.sources.tables import Folder


def _restore_point_files(spark: SparkSession, folder: Folder) -> str:
    """Write the ``point_lines`` table back out as the headerless text files that the point jobs read."""
    return text.write_lines(
        tables.read_table(spark, folder, "point_lines"),
        scratch_folder(spark, "files"),
        "points",
    )


def read_points(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read the coordinates from every valid line of the point files."""
    return text.read_points(
        spark, _restore_point_files(spark, folder), strict=False
    ).select("x", "y")


def outlier_detection_job(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
    k: int = TOP_K,
    buckets: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report exact and grid-based outliers in the point files, plus the top ``k`` outliers and sparsest cells."""
    path = _restore_point_files(spark, folder)
    output = output or scratch_folder(spark, "outliers")
    return detect_outliers(
        spark, path, output, distance, max_neighbors, k, buckets, strict
    )


def kcenter_outlier_job(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    max_neighbors: int = MAX_NEIGHBORS,
    k: int = NUM_FINE_CENTERS,
    buckets: int | None = None,
    seed: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cluster the point files, then count grid-based outliers using the clustering radius as the distance threshold."""
    path = _restore_point_files(spark, folder)
    output = output or scratch_folder(spark, "clusters")
    return cluster_and_count_outliers(
        spark, path, output, max_neighbors, k, buckets, seed, strict
    )


def point_file_ingest(
    spark: SparkSession, folder: Folder, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load raw lines into a typed point table and quarantine invalid lines."""
    lines = tables.read_table(spark, folder, "point_lines")
    return point_files.ingest_point_lines(
        lines, output or scratch_folder(spark, "ingest"), strict
    )


def point_file_audit(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count each file's lines by validation result, showing how many the point jobs would reject and why."""
    return point_files.audit_point_lines(
        tables.read_table(spark, folder, "point_lines")
    )


def vector_file_round_trip(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Export the vectors as text files and read them back."""
    vectors = tables.read_table(spark, folder, "vector_points").withColumnRenamed(
        "vector_id", "id"
    )
    path = point_files.export_vectors(
        vectors, output or scratch_folder(spark, "vectors"), tables.VECTOR_DIMS
    )
    return text.read_vectors(spark, path, tables.VECTOR_DIMS).withColumnRenamed(
        "id", "vector_id"
    )


def outlier_free_export(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Export the points partitioned by day, quarantining exact outliers and invalid rows."""
    points = tables.read_table(spark, folder, "plane_points")
    return point_files.export_without_outliers(
        points, output or scratch_folder(spark, "export"), distance, max_neighbors
    )
