"""Approximate outlier detection on a sparse grid.

The cell diagonal is half the outlier distance. A point's 3x3 block of cells therefore lies entirely
within that distance and everything outside its 7x7 block lies beyond it, so the block totals ``n3``
and ``n7`` are lower and upper bounds on the point's exact neighbour count.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farfield.functions.geometry import grid_index
from farfield.parameters import check_count, check_distance, check_share
from farfield.plans.joins import join_results_by_key
from farfield.plans.ordering import top_rows
from farfield.plans.staging import shuffle_partitions, estimate_partition_count

OUTLIER = "outlier"
UNCERTAIN = "uncertain"
INLIER = "inlier"
BLOCK_REACH = 3
TILE_REACHES = 16
# The 3x3 and 7x7 blocks as kernels for :func:`sum_around`.
SMALL_BLOCK = [1, 1]
LARGE_BLOCK = [BLOCK_REACH] * (BLOCK_REACH + 1)


def with_grid_cell(points: DataFrame, side: float | Column) -> DataFrame:
    """Add the cell ``i, j`` of each point on a square grid anchored at the origin."""
    return points.withColumns(
        {"i": grid_index(F.col("x"), side), "j": grid_index(F.col("y"), side)}
    )


def assign_cells(points: DataFrame, distance: float | Column) -> DataFrame:
    """Add the cell ``i, j`` of each point on the outlier grid for ``distance``."""
    if not isinstance(distance, Column):
        check_distance(distance)
    return with_grid_cell(points, distance / math.sqrt(8))


def count_cells(binned_points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows in each occupied cell as ``size``. The input must already have ``i, j``."""
    return binned_points.groupBy(*by, "i", "j").agg(F.count("*").alias("size"))


def cell_counts(
    points: DataFrame, distance: float | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``i, j, size`` for each occupied cell."""
    return count_cells(assign_cells(points, distance), by)


def tile_index(axis: str, bits: int) -> Column:
    """Return a cell's tile index along one axis, for tiles ``2**bits`` cells wide."""
    return F.shiftright(axis, bits)


def explode_nearby_tiles(axis: str, reach: int, bits: int) -> Column:
    """Generate one row per tile within ``reach`` cells along one axis."""
    return F.explode(
        F.sequence(
            F.shiftright(F.col(axis) - reach, bits),
            F.shiftright(F.col(axis) + reach, bits),
        )
    )


def disc_kernel(radius: float) -> list[int]:
    """Build a :func:`sum_around` kernel covering all cells within ``radius`` cells of the center."""
    return [
        math.floor(math.sqrt(radius**2 - offset**2))
        for offset in range(math.floor(radius) + 1)
    ]


def sum_around(
    cells: DataFrame,
    shapes: Mapping[str, Sequence[int]],
    by: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Add a column per kernel in ``shapes`` that sums ``size`` around each cell. Other columns must be counts.

    A kernel lists its half-height along j at offsets 0, 1, ... along i. Cells are shuffled once,
    into large tiles with overlapping margins. Within a tile, each cell is replicated to nearby grid
    columns, and a sliding window sums along each of them. Rows per tile are bounded by the tile area.
    ``rows``, an optional upper bound on the cell count, is used to limit the rows per task.
    """
    reach = max(max(len(heights) - 1, *heights) for heights in shapes.values())
    # Partition on a hash: Spark normalizes floating-point grouping keys, which would reshuffle the exploded rows.
    group_hash = {"_group": F.hash(*by)} if by else {}
    bits = (TILE_REACHES * reach).bit_length()
    tile_keys = [*group_hash, "tile_i", "tile_j"]
    column_window = Window.partitionBy("i", *tile_keys, *by).orderBy("j")
    passthrough_aggs = [
        F.expr(f"sum(if(di = 0, {name}, NULL)) AS {name}")
        for name in cells.drop(*by, "i", "j").columns
    ]
    num_partitions = max(
        shuffle_partitions(cells.sparkSession),
        estimate_partition_count(cells.sparkSession, (rows or 0) * (2 * reach + 1)),
    )
    row_sums, totals = [], []
    for name, heights in shapes.items():
        window_sums = []
        for height in set(heights):
            matches_height = F.abs("di").isin(
                [offset for offset in range(len(heights)) if heights[offset] == height]
            )
            row_sums.append(
                F.sum(F.when(matches_height, F.col("size")).otherwise(0)).alias(
                    f"{name}_{height}"
                )
            )
            window_sums.append(
                F.sum(f"{name}_{height}").over(
                    column_window.rangeBetween(-height, height)
                )
            )
        totals.append(reduce(add, window_sums).alias(name))
    return (
        cells.withColumn("tile_i", explode_nearby_tiles("i", reach, bits))
        .withColumn("tile_j", explode_nearby_tiles("j", reach, bits))
        .withColumns(group_hash)
        .repartition(num_partitions, *tile_keys)
        .withColumn("di", F.expr(f"explode(sequence({-reach}, {reach}))"))
        .withColumn("i", F.col("i") + F.col("di"))
        .filter(tile_index("i", bits) == F.col("tile_i"))
        .groupBy(*tile_keys, *by, "i", "j")
        .agg(*passthrough_aggs, *row_sums)
        .select("tile_j", *cells.columns, *totals)
        .filter(F.col("size").isNotNull() & (tile_index("j", bits) == F.col("tile_j")))
        .drop("tile_j")
    )


def cell_neighborhoods(
    cells: DataFrame, by: Sequence[str] = (), rows: int | None = None
) -> DataFrame:
    """Add ``n3`` and ``n7``, the point counts of the 3x3 and 7x7 blocks, to each ``i, j, size`` row."""
    return sum_around(cells, {"n3": SMALL_BLOCK, "n7": LARGE_BLOCK}, by, rows)


def grid_label(max_neighbors: int | Column) -> Column:
    """Label a cell as outlier, uncertain or inlier from its ``n3`` and ``n7`` bounds."""
    if not isinstance(max_neighbors, Column):
        check_count("max_neighbors", max_neighbors)
    return (
        F.when(F.col("n7") <= max_neighbors, OUTLIER)
        .when(F.col("n3") <= max_neighbors, UNCERTAIN)
        .otherwise(INLIER)
    )


def grid_totals(max_neighbors: int | Column) -> list[Column]:
    """Return aggregates over cell neighbourhoods: ``points, cells, sure_outliers, uncertain_points``."""
    label = grid_label(max_neighbors)

    def count_points_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("size"))), F.lit(0))

    return [
        count_points_if(F.lit(True)).alias("points"),
        F.count("size").alias("cells"),
        count_points_if(label == OUTLIER).alias("sure_outliers"),
        count_points_if(label == UNCERTAIN).alias("uncertain_points"),
    ]


def approx_outlier_summary(
    points: DataFrame, distance: float, max_neighbors: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count definite and possible outliers; see :func:`grid_totals` for the output columns."""
    return (
        cell_neighborhoods(cell_counts(points, distance, by), by)
        .groupBy(*by)
        .agg(*grid_totals(max_neighbors))
    )


def classify_points(
    points: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Add the containing cell's ``i, j, size, n3, n7, label`` to each point."""
    binned_points = assign_cells(points, distance)
    cells = count_cells(binned_points)
    with_counts = join_results_by_key(
        binned_points, cell_neighborhoods(cells), ["i", "j"], cells, "size"
    )
    return with_counts.withColumn("label", grid_label(max_neighbors))


def classify_probes(
    probes: DataFrame, cells: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return ``id, n3, n7, label`` for each probe, as if it were the only point added to ``cells``."""
    binned_probes = assign_cells(probes, distance)
    probe_cells = count_cells(binned_probes).withColumnRenamed("size", "probes")
    grid = cells.unionByName(
        probe_cells.withColumn("size", F.lit(0)), allowMissingColumns=True
    )
    with_counts = join_results_by_key(
        binned_probes,
        cell_neighborhoods(grid).dropna(subset="probes"),
        ["i", "j"],
        probe_cells,
        "probes",
    )
    with_probe = with_counts.select(
        "id", (F.col("n3") + 1).alias("n3"), (F.col("n7") + 1).alias("n7")
    )
    return with_probe.withColumn("label", grid_label(max_neighbors))


def smallest_cells(cells: DataFrame, count: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` occupied cells with the fewest points, ranked by ``size, i, j``."""
    check_count("count", count)
    return top_rows(cells, ["size", "i", "j"], count, by)


def frequent_cells(points: DataFrame, side: float, phi: float) -> DataFrame:
    """Return ``i, j, size, share, positions`` for cells with at least a fraction ``phi`` of all points."""
    check_distance(side)
    check_share("phi", phi)
    position_counts = with_grid_cell(points.groupBy("x", "y").count(), side)
    cells = position_counts.groupBy("i", "j").agg(
        F.sum("count").alias("size"), F.count("*").alias("positions")
    )
    with_total = cells.withColumn("total", cells.agg(F.sum("size")).scalar())
    frequent = with_total.filter(F.col("size") >= F.col("total") * phi)
    return frequent.select(
        "i", "j", "size", (F.col("size") / F.col("total")).alias("share"), "positions"
    )


def approx_neighbor_counts(
    points: DataFrame, distance: float, tolerance: float = 0.2
) -> DataFrame:
    """Return ``id, est_neighbors``, bounded by the exact counts at ``(1 -/+ tolerance) * distance``.

    Points are snapped to the centers of cells whose diagonal is within the tolerance, so the cost
    scales with the number of occupied cells rather than the number of neighbours.
    """
    check_distance(distance)
    check_share("tolerance", tolerance)
    radius = 1.01 * math.sqrt(2) / tolerance
    binned_points = with_grid_cell(points, distance / radius)
    cells = count_cells(binned_points)
    estimates = sum_around(cells, {"est_neighbors": disc_kernel(radius)})
    return join_results_by_key(
        binned_points, estimates, ["i", "j"], cells, "size"
    ).select("id", "est_neighbors")
