"""Exact distance-based outliers: points with at most ``max_neighbors`` points within ``distance``.

The distance threshold is inclusive, and counts include the point itself and every coincident point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.functions.geometry import is_planar
from farfield.operators import grid
from farfield.operators.neighbors import (
    positions,
    tile_join,
    sum_weights_within_distance,
)
from farfield.operators.reservoir import reservoir_sample
from farfield.operators.vector_neighbors import vector_neighbor_counts
from farfield.parameters import DEFAULT_SEED, check_count, check_distance
from farfield.plans.counting import find_hot_keys
from farfield.plans.joins import join_results_by_key, null_safe_join
from farfield.plans.ordering import top_rows
from farfield.plans.staging import (
    broadcast_if_nonempty,
    repartition_by_row_count,
    create_literal_df,
    materialize,
    materialize_and_count,
)

ABSENT = "absent"
# The highest neighbour limit at which pruning dense cells keeps the number of pairs per position small.
MAX_PRUNING_LIMIT = 255


def assign_fine_cells(points: DataFrame, distance: float | Column) -> DataFrame:
    """Add cell indexes ``i, j`` on a grid fine enough that all points in a cell are neighbours of each other."""
    return grid.with_grid_cell(points, distance * 0.7)


def exact_outliers(
    points: DataFrame,
    distance: float,
    max_neighbors: int,
    by: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Return the outlier points or vectors with their ``neighbors`` count.

    In the plane, a cell whose 3x3 block has more than ``max_neighbors`` points cannot contain an outlier.
    Pruning those cells bounds the pairs per position and keeps the join linear even on very dense data.
    If the limit is too high for effective pruning, the distance join for dense data is used instead.

    If the row count ``rows`` is given, sparse cells are processed in more partitions rather than larger ones.
    """
    check_count("max_neighbors", max_neighbors)
    check_distance(distance)
    if not is_planar(points):
        if by:
            raise ValueError("groups are supported for planar points only")
        return vector_neighbor_counts(points, distance, max_neighbors)
    if by or max_neighbors <= MAX_PRUNING_LIMIT:
        return outliers_of_sparse_cells(points, distance, max_neighbors, by, rows)
    positions_df = materialize(positions(points))
    outlier_positions = (
        sum_weights_within_distance(positions_df, positions_df, distance)
        .filter(F.col("neighbors") <= max_neighbors)
        .drop("id")
    )
    return join_results_by_key(
        points, outlier_positions, ["x", "y"], positions_df, "weight"
    ).select("id", "x", "y", "neighbors")


def outliers_of_sparse_cells(
    points: DataFrame,
    distance: float | Column,
    limit: int | Column,
    by: Sequence[str],
    rows: int | None = None,
) -> DataFrame:
    """Return the planar outliers. ``distance`` and the neighbour ``limit`` may each be one of the ``by`` columns."""
    columns = [*by, "id", "x", "y"]
    cell_keys = ["i", "j", *by]
    binned_points = assign_fine_cells(points.select(*columns), distance / 2)
    if rows is None:
        cells = grid.count_cells(binned_points, by)
        positions_df = positions(points, by).drop("id")
    else:
        binned_points, cells, positions_df = _count_in_bounded_tasks(
            binned_points, limit, by, rows
        )
    block_counts = grid.sum_around(cells, {"n3": grid.SMALL_BLOCK}, by, rows)
    sparse_cells = repartition_by_row_count(
        block_counts.filter(F.col("n3") <= limit), rows, *cell_keys
    )
    pairs = tile_join(
        binned_points.join(sparse_cells, cell_keys, "left_semi").select(*columns),
        positions_df,
        distance,
        by,
        rows,
    )
    counts = pairs.groupBy(*columns).agg(F.sum("near_weight").alias("neighbors"))
    return counts.filter(F.col("neighbors") <= limit)


def _count_in_bounded_tasks(
    binned_points: DataFrame, limit: int | Column, by: Sequence[str], rows: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the candidate outliers, all cells with their size, and all positions with their weight.

    Points in a hot cell cannot be outliers. They are aggregated map-side and never shuffled to a single task.
    """
    cell_keys = ["i", "j", *by]
    position_columns = [*by, "x", "y", "weight"]
    hot_cells = broadcast_if_nonempty(
        find_hot_keys(binned_points, cell_keys, rows).filter(F.col("size") > limit)
    )
    candidates = repartition_by_row_count(
        (
            binned_points
            if hot_cells is None
            else binned_points.join(hot_cells, cell_keys, "left_anti")
        ),
        rows,
        *cell_keys
    )
    cells = grid.count_cells(candidates, by)
    positions_df = positions(candidates, cell_keys).select(*position_columns)
    if hot_cells is not None:
        cells = cells.unionByName(hot_cells)
        positions_df = positions_df.union(
            positions(binned_points.join(hot_cells, cell_keys, "left_semi"), by).select(
                *position_columns
            )
        )
    return candidates, cells, materialize(positions_df)


def mark_outliers(points: DataFrame, distance: float, max_neighbors: int) -> DataFrame:
    """Add ``is_outlier`` to every point."""
    joined = points.join(
        exact_outliers(points, distance, max_neighbors).select("id", "neighbors"),
        "id",
        "left",
    )
    return joined.select(
        *points.columns, F.col("neighbors").isNotNull().alias("is_outlier")
    )


def top_outliers(
    points: DataFrame,
    distance: float,
    max_neighbors: int,
    count: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``count`` outliers with the fewest neighbours, with ``rank`` and the total number of ``outliers``."""
    check_count("count", count)
    outliers = materialize(exact_outliers(points, distance, max_neighbors, by))
    top_ranked = top_rows(outliers, ["neighbors", "id"], count, by)
    totals = outliers.groupBy(*by).agg(F.count("*").alias("outliers"))
    return (
        null_safe_join(top_ranked, totals, by)
        if by
        else top_ranked.withColumn("outliers", totals.scalar())
    )


def grid_exact_agreement(
    points: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Count the ``cells``, ``points`` and ``exact_outliers`` for each grid label."""
    cells = grid.cell_neighborhoods(grid.cell_counts(points, distance))
    outlier_counts = grid.cell_counts(
        exact_outliers(points, distance, max_neighbors), distance
    )
    totals = (
        cells.join(
            outlier_counts.withColumnRenamed("size", "exact"), ["i", "j"], "left"
        )
        .groupBy(grid.grid_label(max_neighbors).alias("label"))
        .agg(
            F.count("*").alias("cells"),
            F.sum("size").alias("points"),
            F.sum("exact").alias("exact_outliers"),
        )
    )
    labels = create_literal_df(
        points.sparkSession,
        [(grid.OUTLIER,), (grid.UNCERTAIN,), (grid.INLIER,)],
        "label string",
    )
    return labels.join(totals, "label", "left").fillna(0)


def status_changes(
    before: DataFrame, after: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return ``id, status_before, status_after`` for points whose status differs between two snapshots."""
    snapshots = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True))
    )
    snapshots, row_count = materialize_and_count(snapshots)
    outliers = exact_outliers(
        snapshots, distance, max_neighbors, ["is_after"], row_count
    )

    def get_status(in_snapshot: Column) -> Column:
        """Map a point's row count in a snapshot to its status: 0 is absent, 1 is an inlier and 2 is an outlier."""
        return F.array(*map(F.lit, (ABSENT, grid.INLIER, grid.OUTLIER)))[
            F.count_if(in_snapshot)
        ]

    combined = snapshots.select("id", "is_after").union(
        outliers.select("id", "is_after")
    )
    statuses = (
        repartition_by_row_count(combined, row_count, "id")
        .groupBy("id")
        .agg(
            get_status(~F.col("is_after")).alias("status_before"),
            get_status(F.col("is_after")).alias("status_after"),
        )
    )
    return statuses.filter(F.col("status_before") != F.col("status_after"))


def sampled_outlier_share(
    points: DataFrame,
    distance: float,
    max_neighbors: int,
    sample_size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the outlier fraction by counting neighbours in the full dataset for a uniform sample.

    Returns one row: ``points, sampled, sampled_outliers, est_share``.
    """
    check_distance(distance)
    check_count("max_neighbors", max_neighbors)
    points = materialize(points)
    total = points.count()
    sample = reservoir_sample(points, sample_size, seed, key="id", population=total)
    scored_sample = sum_weights_within_distance(
        materialize(positions(sample)), materialize(positions(points)), distance
    )
    outlier_weight = F.when(F.col("neighbors") <= max_neighbors, F.col("weight"))
    counts = scored_sample.agg(
        F.lit(total).cast("bigint").alias("points"),
        F.zeroifnull(F.sum("weight")).alias("sampled"),
        F.zeroifnull(F.sum(outlier_weight)).alias("sampled_outliers"),
    )
    return counts.withColumn("est_share", F.try_divide("sampled_outliers", "sampled"))
