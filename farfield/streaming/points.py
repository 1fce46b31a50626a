"""Exact outlier alerts and k-center clustering on a stream of ``id, x, y`` rows."""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.operators.neighbors import tile_join
from farfield.operators.outliers import assign_fine_cells
from farfield.operators.traversal import farthest_first
from farfield.parameters import check_count, check_distance
from farfield.plans.ordering import top_rows
from farfield.plans.staging import broadcast_if_small, materialize_and_count
from farfield.streaming.base import ARRIVALS, OutOfOrderError, StreamJob
from farfield.streaming.cells import (
    CELL_LOCALITY_EXPR,
    REGION_BITS,
    read_regions,
    find_nearby_regions,
)
from farfield.streaming.state import Table

GRID_POINT_SCHEMA = "id bigint, x double, y double, i bigint, j bigint"
FINE_CELLS_PER_DISTANCE = 2
CORESET_SCHEMA = "id bigint, x double, y double, exponent bigint"
CELLS_PER_CENTER = 49
CORESETS_PER_TASK = 64
# Base-2 exponents, ranging from the smallest positive double to beyond the largest coordinate.
EXPONENTS = range(-1074, 32)


class OutlierAlerts(StreamJob[DataFrame]):
    """Alert on points that are outliers on arrival, and clear each alert once its point is no longer an outlier.

    New points must arrive in ``id`` order; duplicates may arrive at any time. The tables are hash-partitioned
    by location into ``parts`` partitions, and a batch reads only the partitions near its points.
    """

    tables = {
        ARRIVALS: Table(GRID_POINT_SCHEMA),
        "points": Table(GRID_POINT_SCHEMA, locality=CELL_LOCALITY_EXPR),
        "alerts": Table(
            f"{GRID_POINT_SCHEMA}, neighbors_on_arrival bigint, cleared_by bigint",
            keys=("id", "i", "j"),
            locality=CELL_LOCALITY_EXPR,
        ),
    }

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

    def step(self, batch: DataFrame) -> None:
        max_neighbors = self._max_neighbors
        new_points = self._store_first_deliveries(
            assign_fine_cells(batch, self._distance)
        )
        affected_regions = find_nearby_regions(new_points, FINE_CELLS_PER_DISTANCE)
        search_regions = find_nearby_regions(
            new_points, 2**REGION_BITS + FINE_CELLS_PER_DISTANCE
        )

        # Prune both sides of the join: later points in a fine cell already have too many neighbors, and
        # later points at the same coordinates are never among any point's earliest neighbors.
        candidates = top_rows(new_points, ["id"], max_neighbors, ["i", "j"]).select(
            "id", "x", "y"
        )
        stored_points = read_regions(self.state, "points", search_regions)
        targets = top_rows(stored_points, ["id"], max_neighbors + 1, ["x", "y"]).select(
            "id", "x", "y"
        )
        new_alerts = (
            tile_join(candidates, targets, self._distance)
            .filter(F.col("near_id") <= F.col("id"))
            .groupBy("id", "x", "y")
            .agg(F.count("*").alias("neighbors_on_arrival"))
            .filter(F.col("neighbors_on_arrival") <= max_neighbors)
        )

        open_alerts = (
            read_regions(self.state, "alerts", affected_regions)
            .filter("cleared_by IS NULL")
            .select(*new_alerts.columns)
        )
        alerts = new_alerts.withColumn("is_new", F.lit(True)).union(
            open_alerts.withColumn("is_new", F.lit(False))
        )
        earliest_neighbors = top_rows(
            tile_join(alerts, targets, self._distance),
            ["near_id"],
            max_neighbors + 1,
            ["id"],
        )
        cleared_by = F.max(F.when(F.col("rank") > max_neighbors, F.col("near_id")))
        evaluated_alerts = earliest_neighbors.groupBy(*alerts.columns).agg(
            cleared_by.alias("cleared_by")
        )
        changed_alerts = evaluated_alerts.filter(
            F.col("is_new") | F.col("cleared_by").isNotNull()
        )
        self.state.add("alerts", assign_fine_cells(changed_alerts, self._distance))

    def result(self) -> DataFrame:
        """Return ``id, neighbors_on_arrival, cleared_by``. ``cleared_by`` is null while the point is an outlier."""
        return self.state.read("alerts").drop("x", "y", "i", "j")

    def _store_first_deliveries(self, batch: DataFrame) -> DataFrame:
        last_id = self.state.counters.get("last_id")
        min_id, max_id = batch.agg(F.min("id"), F.max("id")).first()
        if last_id is not None and min_id is not None and min_id <= last_id:
            expected_duplicates = (
                batch.filter(F.col("id") <= last_id).select("id", "i", "j").distinct()
            )
            stored_points = self.state.read(
                "points", matching=broadcast_if_small(expected_duplicates)
            )
            if late_point := expected_duplicates.join(
                stored_points, "id", "left_anti"
            ).first():
                raise OutOfOrderError(
                    f"point {late_point.id} first arrived after point {last_id}"
                )
            batch = batch.filter(F.col("id") > last_id)
        if max_id is not None and (last_id is None or max_id > last_id):
            self.state.counters["last_id"] = max_id
        new_points = self.state.replace(ARRIVALS, batch.dropDuplicates(["id"]))
        self.state.add("points", new_points)
        return new_points


class StreamingCenters(StreamJob[DataFrame]):
    """Select ``k`` centers from a bounded-size coreset. Tolerates duplicate and out-of-order rows.

    The coreset holds the lowest-id point per cell, using the finest grid with a power-of-two cell size on
    which the points occupy at most ``49 k`` cells. The grids are nested, so coresets merge losslessly and
    the result is independent of batching and partitioning. If the cell size reached two thirds of the optimal
    radius, the next finer grid would also fit, so the centers are a 3-approximation.
    """

    tables = {"coreset": Table(CORESET_SCHEMA)}

    def __init__(self, spark: SparkSession, folder: str, k: int):
        check_count("k", k, 1)
        super().__init__(spark, folder, k=k)
        self._k, self._capacity = k, k * CELLS_PER_CENTER

    def step(self, batch: DataFrame) -> None:
        """Build a coreset per partition in a single pass, then merge them with a tree reduction."""
        new_points = batch.select(
            "id", "x", "y", F.lit(EXPONENTS.start).alias("exponent")
        )
        candidates = self.state.read("coreset").union(new_points)
        reducer = _make_coreset_reducer(self._capacity)
        num_tasks = math.inf
        while num_tasks > 1:
            candidates, row_count = materialize_and_count(
                candidates.mapInArrow(reducer, CORESET_SCHEMA)
            )
            num_tasks = row_count // (self._capacity * CORESETS_PER_TASK) + 1
            candidates = candidates.repartition(num_tasks)
        self.state.replace("coreset", candidates.mapInArrow(reducer, CORESET_SCHEMA))

    def result(self) -> DataFrame:
        """Return the centers as ``rank, id, x, y``."""
        return farthest_first(
            self.state.read("coreset"), self._k, largest_group=self._capacity
        ).drop("radius")


def _make_coreset_reducer(
    capacity: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coreset = []
        for batch in filter(len, batches):
            coreset = _build_coreset(
                pa.Table.from_batches([*coreset, batch]).sort_by("id"), capacity
            ).to_batches()
        yield from coreset

    return reduce_partition


def _build_coreset(points: pa.Table, capacity: int) -> pa.Table:
    """Return the first row per cell of the finest grid with at most ``capacity`` non-empty cells.

    The grid is never finer than any input row's ``exponent``.
    """
    coords = np.column_stack([points["x"], points["y"]])

    def get_first_indices(exponent: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            corners = np.ldexp(np.floor(np.ldexp(coords, -exponent)), exponent)
        # A coordinate that overflows when scaled is already aligned to the grid.
        return np.unique(
            np.where(np.isfinite(corners), corners, coords).view(complex),
            return_index=True,
        )[1]

    exponent = int(points["exponent"].to_numpy().max())
    if len(indices := get_first_indices(exponent)) > capacity:
        coarser_exponents = range(exponent + 1, EXPONENTS.stop)
        exponent = coarser_exponents[
            bisect_left(
                coarser_exponents,
                True,
                key=lambda exp: len(get_first_indices(exp)) <= capacity,
            )
        ]
        indices = get_first_indices(exponent)
    return points.take(indices).set_column(
        3, points.field("exponent"), pa.array(np.full(len(indices), exponent))
    )
