"""Profile point datasets and apply change records to them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.functions.geometry import is_valid_point
from farfield.plans.ordering import top_rows


def point_count(points: DataFrame) -> DataFrame:
    """Return one row with the number of ``points``; coincident points count separately."""
    return points.agg(F.count("*").alias("points"))


def profile_points(raw_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return counts, data quality metrics and extent per group of raw rows, which may be duplicated or invalid."""
    is_valid = is_valid_point()
    masked = raw_df.select(
        *by,
        "id",
        F.when(is_valid, F.col("x")).alias("x"),
        F.when(is_valid, F.col("y")).alias("y")
    )
    delivery_counts = masked.groupBy(*by, "id", "x", "y").count()
    position_counts = delivery_counts.groupBy(*by, "x", "y").agg(
        F.sum("count").alias("rows"), F.count("*").alias("ids")
    )

    def count_ids_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("ids")).otherwise(0))

    return position_counts.groupBy(*by).agg(
        F.sum("rows").alias("delivered_rows"),
        count_ids_where(F.col("x").isNotNull()).alias("points"),
        count_ids_where(F.col("x").isNull()).alias("unusable_points"),
        F.count("x").alias("positions"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each ``id`` by ``changed_at``, breaking ties by highest ``change_id``."""
    return top_rows(
        changes, [F.desc("changed_at"), F.desc("change_id")], 1, ["id"]
    ).drop("rank")


def apply_changes(points: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each id's latest change as an upsert or delete. A change with invalid coordinates removes the point."""
    latest_changes = get_latest_changes(changes)
    upserts = latest_changes.filter(~F.col("is_deleted") & is_valid_point()).select(
        "id", "x", "y"
    )
    return (
        points.select("id", "x", "y")
        .join(latest_changes, "id", "left_anti")
        .unionByName(upserts)
    )
