"""Streaming jobs that maintain a persisted grid or classify a stream against one.

Their tables are hash-partitioned by location into ``parts`` partitions. More partitions let a spatially
localized batch scan less data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.functions.geometry import is_valid_point
from farfield.operators import grid
from farfield.operators.point_sets import get_latest_changes
from farfield.parameters import check_count, check_distance
from farfield.plans.staging import broadcast_if_small, materialize
from farfield.streaming.base import ARRIVALS, StreamJob
from farfield.streaming.state import INITIAL_LOAD, JobState, Table

REGION_BITS = 7
# Co-locate each square of 32 by 32 regions in one partition.
CELL_LOCALITY_EXPR = f"i >> {REGION_BITS + 5}, j >> {REGION_BITS + 5}"
CELLS_TABLE = Table(
    "i bigint, j bigint, size bigint", keys=("i", "j"), locality=CELL_LOCALITY_EXPR
)


def find_nearby_regions(cells: DataFrame, reach: int) -> DataFrame:
    """Return the regions (large tiles) within ``reach`` cells of ``cells``, to limit the state a batch reads."""
    regions = cells.withColumn(
        "region_i", grid.explode_nearby_tiles("i", reach, REGION_BITS)
    )
    regions = regions.select(
        "region_i", grid.explode_nearby_tiles("j", reach, REGION_BITS).alias("region_j")
    )
    return broadcast_if_small(regions.distinct())


def filter_by_regions(cells: DataFrame, regions: DataFrame) -> DataFrame:
    join_condition = [
        grid.tile_index(axis, REGION_BITS) == F.col(f"region_{axis}") for axis in "ij"
    ]
    return cells.join(regions, join_condition, "left_semi")


def read_regions(state: JobState, table_name: str, regions: DataFrame) -> DataFrame:
    """Read a table's rows in the given regions, pruning partitions that contain none of those regions."""
    corners = regions.select(
        *(F.shiftleft(f"region_{axis}", REGION_BITS).alias(axis) for axis in "ij")
    )
    return filter_by_regions(state.read(table_name, near=corners), regions)


class GridOutlierCells(StreamJob[DataFrame]):
    """Incrementally maintain the table of sure and uncertain outlier cells. Points may arrive in any order.

    Spark's state store deduplicates points and counts them per cell. Each batch then re-evaluates only
    the affected regions, upserts the flagged cells that changed, and deletes those no longer flagged.
    """

    tables = {
        ARRIVALS: Table(CELLS_TABLE.schema),
        "cells": CELLS_TABLE,
        "flagged": CELLS_TABLE._replace(
            schema=f"{CELLS_TABLE.schema}, n3 bigint, n7 bigint"
        ),
    }
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        distance: float,
        max_neighbors: int,
        parts: int | None = None,
    ):
        check_distance(distance)
        check_count("max_neighbors", max_neighbors)
        super().__init__(
            spark, folder, parts, distance=distance, max_neighbors=max_neighbors
        )
        self._distance = distance
        self._max_neighbors = max_neighbors

    def prepare(self, stream: DataFrame) -> DataFrame:
        return grid.cell_counts(stream.dropDuplicates(["id"]), self._distance)

    def step(self, batch: DataFrame) -> None:
        state = self.state
        changed_cells = state.replace(ARRIVALS, batch)
        state.add("cells", changed_cells)
        affected_regions = find_nearby_regions(changed_cells, grid.BLOCK_REACH)
        nearby_cells = read_regions(
            state,
            "cells",
            find_nearby_regions(changed_cells, 2**REGION_BITS + grid.BLOCK_REACH),
        )
        neighborhoods = filter_by_regions(
            grid.cell_neighborhoods(nearby_cells), affected_regions
        )

        previous = read_regions(state, "flagged", affected_regions).select(
            "i", "j", F.col("n7").alias("earlier_n7")
        )
        joined = neighborhoods.join(previous, ["i", "j"], "left").withColumn(
            "is_removed", F.col("n3") > self._max_neighbors
        )
        # Counts only increase, so any change in a cell's neighborhood also changes its n7.
        has_changed = F.coalesce(
            F.col("n7") != F.col("earlier_n7"), ~F.col("is_removed")
        )
        state.add("flagged", joined.filter(has_changed))

    def result(self) -> DataFrame:
        """Return the flagged cells as ``i, j, size, n3, n7, label``."""
        return self.state.read("flagged").withColumn(
            "label", grid.grid_label(self._max_neighbors)
        )


class ProbeClasses(StreamJob[DataFrame]):
    """Classify each incoming probe once, against a grid snapshot of ``points`` taken on the job's first run."""

    tables = {
        "grid": CELLS_TABLE,
        ARRIVALS: Table("id bigint, x double, y double"),
        "labels": Table("id bigint, n3 bigint, n7 bigint, label string"),
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        points: DataFrame,
        distance: float,
        max_neighbors: int,
        parts: int | None = None,
    ):
        check_distance(distance)
        check_count("max_neighbors", max_neighbors)
        super().__init__(
            spark, folder, parts, distance=distance, max_neighbors=max_neighbors
        )
        self._distance = distance
        self._max_neighbors = max_neighbors
        if not self.state.has_committed(INITIAL_LOAD):
            with self.state.batch(INITIAL_LOAD):
                self.state.replace("grid", grid.cell_counts(points, distance))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["id"])

    def step(self, batch: DataFrame) -> None:
        probes = self.state.replace(ARRIVALS, batch)
        probe_regions = find_nearby_regions(
            grid.assign_cells(probes, self._distance), grid.BLOCK_REACH
        )
        cells = read_regions(self.state, "grid", probe_regions)
        self.state.add(
            "labels",
            grid.classify_probes(probes, cells, self._distance, self._max_neighbors),
        )

    def result(self) -> DataFrame:
        return self.state.read("labels")


class CellTableMerge(StreamJob[DataFrame]):
    """Merge a CDC stream of ``id, changed_at, change_id, is_deleted, x, y`` into the point and cell tables.

    Both tables are initialized from ``points``. Each point stores the version of its last applied change, and
    a deleted point remains as a tombstone with null coordinates, so stale and duplicate changes are ignored.
    """

    tables = {
        "points": Table(
            "id bigint, x double, y double, changed_at timestamp_ntz, change_id bigint",
            keys=("id",),
            locality="id >> 16",
            optional=("changed_at", "change_id"),
        ),
        "cells": CELLS_TABLE,
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        points: DataFrame,
        distance: float,
        parts: int | None = None,
    ):
        check_distance(distance)
        super().__init__(spark, folder, parts, distance=distance)
        self._distance = distance
        if not self.state.has_committed(INITIAL_LOAD):
            with self.state.batch(INITIAL_LOAD):
                stored_points = self.state.replace(
                    "points", points.select("id", "x", "y")
                )
                self.state.replace("cells", grid.cell_counts(stored_points, distance))

    def step(self, batch: DataFrame) -> None:
        state = self.state
        version = F.struct("changed_at", "change_id")
        latest_changes = get_latest_changes(batch)
        stored_points = state.read(
            "points", matching=broadcast_if_small(latest_changes.select("id"))
        )
        stored_points = stored_points.select(
            "id", version.alias("old_version"), F.struct("x", "y").alias("old")
        )
        is_newer = F.col("old_version.change_id").isNull() | (
            version > F.col("old_version")
        )
        new_coords = {axis: F.when(~F.col("is_deleted"), F.col(axis)) for axis in "xy"}
        upserts = materialize(
            latest_changes.join(stored_points, "id", "left")
            .filter(is_newer)
            .withColumns(new_coords)
        )
        state.add("points", upserts)

        point_deltas = upserts.select("x", "y", F.lit(1).alias("size")).union(
            upserts.select("old.x", "old.y", F.lit(-1))
        )
        cell_deltas = grid.assign_cells(
            point_deltas.filter(is_valid_point()), self._distance
        ).select("i", "j", "size")
        previous_counts = state.read(
            "cells",
            matching=broadcast_if_small(cell_deltas.select("i", "j").distinct()),
        )
        updated_counts = (
            previous_counts.union(cell_deltas)
            .groupBy("i", "j")
            .agg(F.sum("size").alias("size"))
        )
        state.add("cells", updated_counts.withColumn("is_removed", F.col("size") == 0))

    def result(self) -> DataFrame:
        """Return the non-empty cells as ``i, j, size``."""
        return self.state.read("cells")
