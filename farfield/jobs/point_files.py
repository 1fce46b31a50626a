"""Ingestion and export jobs that convert points between text files and typed tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.geometry import is_valid_point, is_valid_vector
from farfield.operators.outliers import exact_outliers
from farfield.parameters import check_count
from farfield.plans.staging import materialize, materialize_step
from farfield.sources.sinks import write_result
from farfield.sources.tables import usable_points
from farfield.sources.text import filter_valid_points, parse_point_lines, write_vectors


def ingest_point_lines(
    lines: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Parse ``line_id, file_name, line`` rows into the ``points`` and ``rejected`` tables in ``output``.

    Reruns overwrite both tables. Returns the saved points.
    """
    valid_points = filter_valid_points(
        materialize(parse_point_lines(lines)), strict, output
    )
    return write_result(valid_points, output, "points")


def audit_point_lines(lines: DataFrame) -> DataFrame:
    """Summarize validation results per file as ``file_name, verdict, line_count, first_line_id``."""
    return (
        parse_point_lines(lines)
        .groupBy("file_name", "verdict")
        .agg(F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def export_vectors(df: DataFrame, output: str, dims: int) -> str:
    """Write valid ``id, coords`` rows as text and invalid rows to ``rejected``. Returns the text output path."""
    check_count("dims", dims, 1)
    is_valid = F.coalesce(is_valid_vector(dims), F.lit(False))
    write_result(df.filter(~is_valid), output, "rejected")
    return write_vectors(df.filter(is_valid), output, "vectors")


def export_without_outliers(
    df: DataFrame, output: str, distance: float, max_neighbors: int
) -> DataFrame:
    """Deduplicate by ``point_id`` and write each row, with all columns, to ``kept``, ``outlier`` or ``unusable``.

    ``kept`` is partitioned by ``received_day``, and reruns overwrite all three tables. Returns a summary
    of the saved tables: ``destination, received_day, row_count, min_point_id, max_point_id``.
    """
    # The materialized data stays partitioned by id, so the two joins below shuffle only the outlier ids.
    deduplicated = materialize_step(
        df.dropDuplicates(["point_id"]).withColumn(
            "received_day", F.col("received_at").cast("date")
        )
    )
    is_valid = F.coalesce(is_valid_point(), F.lit(False))
    outlier_points = exact_outliers(
        usable_points(deduplicated, "point_id"), distance, max_neighbors
    )
    outliers = deduplicated.join(
        outlier_points.select(F.col("id").alias("point_id")), "point_id", "left_semi"
    )
    outliers = write_result(outliers, output, "outlier")
    inliers = (
        deduplicated.filter(is_valid)
        .join(outliers, "point_id", "left_anti")
        .hint("rebalance", "received_day")
    )
    saved_tables = {
        "outlier": outliers,
        "kept": write_result(inliers, output, "kept", partition_by=["received_day"]),
        "unusable": write_result(deduplicated.filter(~is_valid), output, "unusable"),
    }
    tagged_tables = (
        table.withColumn("destination", F.lit(name))
        for name, table in saved_tables.items()
    )
    return (
        reduce(DataFrame.unionByName, tagged_tables)
        .groupBy("destination", "received_day")
        .agg(
            F.count("*").alias("row_count"),
            F.min("point_id").alias("min_point_id"),
            F.max("point_id").alias("max_point_id"),
        )
    )
