"""Readers for a data folder's Parquet tables that select valid rows in the schemas operators expect."""

import sys
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.functions.geometry import is_valid_point, is_valid_vector

VECTOR_DIMS = 8
EMBEDDING_DIMS = 64

POINT_SCHEMA = "point_id bigint, set_id bigint, x double, y double, observed_at timestamp_ntz, received_at timestamp_ntz"
SCHEMAS = {
    "point_lines": "line_id bigint, file_name string, line string",
    "plane_points": POINT_SCHEMA,
    "island_points": POINT_SCHEMA,
    "point_changes": (
        "change_id bigint, point_id bigint, changed_at timestamp_ntz, is_deleted boolean, x double, y double"
    ),
    "probe_points": "probe_id bigint, x double, y double, is_anomaly boolean",
    "vector_points": "vector_id bigint, coords array<double>",
    "item_lines": "seq bigint, line string",
    "item_arrivals": "seq bigint, stream_id bigint, item bigint, sent_at timestamp_ntz, received_at timestamp_ntz",
    "center_sites": "site_id bigint, layout_id bigint, x double, y double",
    "outlier_runs": "run_id bigint, set_id bigint, d double, m int, k int, l int",
    "frequent_runs": "run_id bigint, stream_id bigint, n bigint, phi double, epsilon double, delta double",
    "events": "event_id bigint, value double, props string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


# A directory containing each table as ``<name>.parquet``, or a mapping from table name to path.
Folder = str | Mapping[str, str]


def table_path(folder: Folder, name: str) -> str:
    return folder[name] if isinstance(folder, Mapping) else f"{folder}/{name}.parquet"


def override_table_paths(folder: Folder, overrides: Mapping[str, str]) -> Folder:
    """Return the table paths for ``folder`` with ``overrides`` applied."""
    if unknown := overrides.keys() - SCHEMAS.keys():
        raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
    base_paths = (
        folder
        if isinstance(folder, Mapping)
        else {name: table_path(folder, name) for name in SCHEMAS}
    )
    return {**base_paths, **overrides}


def read_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def usable_points(rows: DataFrame, id_column: str, *keep: str) -> DataFrame:
    """Select ``id, x, y`` and the ``keep`` columns from batch or streaming rows with valid coordinates."""
    return rows.filter(is_valid_point()).select(
        F.col(id_column).alias("id"), "x", "y", *keep
    )


def read_delivered_points(spark: SparkSession, folder: Folder, *keep: str) -> DataFrame:
    """Read valid points, including duplicate deliveries, for operators that deduplicate without a shuffle."""
    return usable_points(read_table(spark, folder, "plane_points"), "point_id", *keep)


def points(spark: SparkSession, folder: Folder, *keep: str) -> DataFrame:
    return read_delivered_points(spark, folder, *keep).dropDuplicates(["id"])


def read_changes(spark: SparkSession, folder: Folder) -> DataFrame:
    return read_table(spark, folder, "point_changes").withColumnRenamed(
        "point_id", "id"
    )


def read_probes(spark: SparkSession, folder: Folder, *keep: str) -> DataFrame:
    return usable_points(
        read_table(spark, folder, "probe_points"), "probe_id", *keep
    ).dropDuplicates(["id"])


def read_sites(spark: SparkSession, folder: Folder) -> DataFrame:
    return usable_points(
        read_table(spark, folder, "center_sites"), "site_id", "layout_id"
    )


def read_vector_points(spark: SparkSession, folder: Folder) -> DataFrame:
    return (
        read_table(spark, folder, "vector_points")
        .toDF("id", "coords")
        .filter(is_valid_vector(VECTOR_DIMS))
    )


def read_embeddings(spark: SparkSession, folder: Folder) -> DataFrame:
    rows = read_table(spark, folder, "embeddings")
    vectors = rows.select(
        F.col("vec_id").alias("id"),
        F.col("embedding").cast("array<double>").alias("coords"),
    )
    return vectors.filter(is_valid_vector(EMBEDDING_DIMS, limit=sys.float_info.max))


def read_delivered_elements(
    spark: SparkSession, folder: Folder, *keep: str
) -> DataFrame:
    """Read arrivals with a non-null item, including duplicate deliveries."""
    return (
        read_table(spark, folder, "item_arrivals")
        .filter(F.col("item").isNotNull())
        .select("seq", *keep, "item")
    )


def elements(spark: SparkSession, folder: Folder, *keep: str) -> DataFrame:
    return read_delivered_elements(spark, folder, *keep).dropDuplicates(["seq"])
