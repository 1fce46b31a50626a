"""Exact distance joins and neighbour counts in the plane.

Coincident points are first aggregated into weighted positions, giving one row per distinct coordinate pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.functions.draws import salt_bucket
from farfield.functions.geometry import (
    ROUNDING_MARGIN,
    grid_index,
    grid_indexes_within,
    is_planar,
    length,
)
from farfield.operators.crowds import crowd_join
from farfield.operators.vector_neighbors import vector_neighbor_counts
from farfield.parameters import check_distance
from farfield.plans.joins import LANE_ROWS, join_results_by_key, prefilter_by_keys
from farfield.plans.staging import (
    broadcast_if_nonempty,
    broadcast_if_small,
    repartition_by_row_count,
    materialize,
    shuffle_partitions,
    estimate_partition_count,
)

CROWDED_TILE = 2_000
# Region width in tiles. A region fits in one task even if all its tiles are close to CROWDED_TILE rows.
REGION_TILES = 8
TILE_KEYS = ["tile_x", "tile_y"]


def positions(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct ``x, y``, with its point count as ``weight`` and its lowest ``id``."""
    return points.groupBy(*by, "x", "y").agg(
        F.count("*").alias("weight"), F.min("id").alias("id")
    )


def expand_results_to_points(
    points: DataFrame, results: DataFrame, positions_df: DataFrame
) -> DataFrame:
    """Return each point's ``id`` with the columns that ``results`` adds to its position.

    ``positions_df`` must be materialized. A position of weight 1 already has its point's id, so only
    positions with multiple points are joined back. ``results`` is read twice.
    """
    columns = ["id", *results.drop(*positions_df.columns).columns]
    has_duplicates = F.col("weight") > 1
    coincident_points = prefilter_by_keys(
        points, positions_df.filter(has_duplicates).select("x", "y")
    )
    expanded = join_results_by_key(
        coincident_points,
        results.filter(has_duplicates).drop("id"),
        ["x", "y"],
        positions_df,
        "weight",
    )
    return (
        results.filter(~has_duplicates)
        .select(*columns)
        .union(expanded.select(*columns))
    )


def _assign_tiles(rows: DataFrame, side: float | Column) -> DataFrame:
    return rows.withColumns(
        {f"tile_{axis}": grid_index(F.col(axis), side) for axis in "xy"}
    )


def tile_join(
    sources: DataFrame,
    targets: DataFrame,
    distance: float | Column,
    by: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Join each source to the targets within ``distance``, prefixing target columns with ``near_``.

    Each target is assigned to one square tile of width ``2 * distance``, and each source is replicated to
    the four tiles its search circle overlaps. Every tile must have few sources; otherwise use
    :func:`distance_join`. The work is then linear in the row count, so Spark's adaptive skew join can
    split a tile with many targets by size. If ``rows``, an upper bound on either side's row count, is
    given, it sizes the partitions instead and skewed tiles are salted.
    """
    tile_size = distance * 2
    # A single integer key sorts faster than two. Tiles with colliding keys are too far apart to produce a pair.
    tile_key = F.expr("(tile_x << 32) | (tile_y & 4294967295)")
    tiled_sources = sources
    for axis in "xy":
        tiled_sources = tiled_sources.withColumn(
            f"tile_{axis}",
            F.explode(grid_indexes_within(F.col(axis), distance, tile_size)),
        )
    target_columns = [
        F.col(name).alias(name if name in by else f"near_{name}")
        for name in targets.columns
    ]
    tiled_targets = _assign_tiles(targets, tile_size).select(
        *target_columns, tile_key.alias("tile")
    )
    tiled_sources, join_keys = tiled_sources.select(
        *sources.columns, tile_key.alias("tile")
    ), ["tile", *by]
    if rows is not None:
        salt_counts = tiled_targets.groupBy(*join_keys).agg(
            F.ceil(F.count("*") / LANE_ROWS).alias("_lanes")
        )
        if (
            skewed_tiles := broadcast_if_nonempty(
                salt_counts.filter(F.col("_lanes") > 1)
            )
        ) is not None:
            num_salts = F.coalesce("_lanes", F.lit(1))
            tiled_targets = tiled_targets.join(
                skewed_tiles, join_keys, "left"
            ).withColumn("_lane", salt_bucket(num_salts, "near_x", "near_y"))
            tiled_sources = tiled_sources.join(
                skewed_tiles, join_keys, "left"
            ).withColumn("_lane", F.explode(F.sequence(F.lit(0), num_salts - 1)))
            join_keys = [*join_keys, "_lane"]
        # Size partitions for both sides: four copies of each source plus one of each target.
        tiled_sources, tiled_targets = (
            repartition_by_row_count(df.drop("_lanes"), 5 * rows, *join_keys)
            for df in (tiled_sources, tiled_targets)
        )
    pairs = tiled_sources.join(tiled_targets.hint("merge"), join_keys).drop("_lane")
    with_distance = pairs.withColumn(
        "gap", length(F.col("x") - F.col("near_x"), F.col("y") - F.col("near_y"))
    )
    return with_distance.filter(F.col("gap") <= distance).drop(
        "tile", "near_x", "near_y"
    )


def distance_join(
    sources: DataFrame,
    targets: DataFrame,
    distance: float,
    merge: bool,
    summed: bool = False,
) -> DataFrame:
    """Join two materialized position tables like :func:`tile_join`, allowing dense tiles on both sides.

    Sources in or adjacent to a dense tile use :func:`crowd_join` instead; see that function for ``merge``.
    With ``summed``, each source's matches are aggregated into one row with only their total ``near_weight``.
    """
    tile_size = distance * 2
    coordinates = targets.select("x", "y")
    if sources is not targets:
        coordinates = coordinates.union(sources.select("x", "y"))
    targets = targets.select("id", "x", "y", "weight")
    tile_counts = _assign_tiles(coordinates, tile_size).groupBy(*TILE_KEYS).count()
    dense_tiles = broadcast_if_nonempty(
        tile_counts.filter(F.col("count") > CROWDED_TILE).select(*TILE_KEYS)
    )

    def sum_if_requested(pairs: DataFrame, *by: str) -> DataFrame:
        return (
            _sum_neighbor_weights(pairs, [*by, *sources.columns]) if summed else pairs
        )

    def join_sparse(sparse_sources: DataFrame, sparse_targets: DataFrame) -> DataFrame:
        sparse_sources, sparse_targets = _partition_by_region(
            sparse_sources, sparse_targets, distance, coordinates.count()
        )
        return sum_if_requested(
            tile_join(sparse_sources, sparse_targets, distance, ["_task"]), "_task"
        ).drop("_task")

    if dense_tiles is None:
        return join_sparse(sources, targets)

    def filter_by_tiles(rows: DataFrame, tiles: DataFrame, how: str) -> DataFrame:
        return (
            _assign_tiles(rows, tile_size).join(tiles, TILE_KEYS, how).drop(*TILE_KEYS)
        )

    buffered_tiles = _expand_to_adjacent_tiles(dense_tiles)
    candidate_targets = filter_by_tiles(
        targets, _expand_to_adjacent_tiles(buffered_tiles), "left_semi"
    )
    dense_pairs = crowd_join(
        filter_by_tiles(sources, buffered_tiles, "left_semi"),
        candidate_targets,
        distance,
        merge,
        summed,
    )
    sparse_pairs = join_sparse(
        filter_by_tiles(sources, buffered_tiles, "left_anti"),
        filter_by_tiles(targets, dense_tiles, "left_anti"),
    )
    return sparse_pairs.unionByName(sum_if_requested(dense_pairs))


def _partition_by_region(
    sources: DataFrame, targets: DataFrame, distance: float, rows: int
) -> tuple[DataFrame, DataFrame]:
    """Partition sources by square region, and replicate each target to the partitions of all regions in range.

    This co-locates each source with its neighbours, so a join or aggregation whose keys include the partition
    id ``_task`` needs no shuffle. No tile may be dense. ``rows`` is an upper bound on either side's row count.
    """
    # Per position, a partition holds four source copies, one or two target copies, and a partial and a final sum.
    num_partitions = max(
        shuffle_partitions(sources.sparkSession),
        estimate_partition_count(sources.sparkSession, 8 * rows),
    )
    region_size = distance * 2 * REGION_TILES
    radius = distance * ROUNDING_MARGIN

    def get_partition_id(dx: float, dy: float) -> Column:
        return salt_bucket(
            num_partitions,
            grid_index(F.col("x") + dx, region_size),
            grid_index(F.col("y") + dy, region_size),
        ).cast("int")

    corner_partitions = F.array(
        *(
            get_partition_id(dx, dy)
            for dx in (-radius, radius)
            for dy in (-radius, radius)
        )
    )
    # After a hash repartition, Spark would shuffle again for a join that has more keys than ``_task``.
    return (
        sources.withColumn("_task", get_partition_id(0.0, 0.0)).repartitionById(
            num_partitions, "_task"
        ),
        targets.withColumn(
            "_task", F.explode(F.array_distinct(corner_partitions))
        ).repartitionById(num_partitions, "_task"),
    )


def _sum_neighbor_weights(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    return pairs.groupBy(*keys).agg(F.sum("near_weight").alias("near_weight"))


def _expand_to_adjacent_tiles(tiles: DataFrame) -> DataFrame:
    """Return the given tiles and all tiles adjacent to them."""
    for name in TILE_KEYS:
        tiles = tiles.withColumn(
            name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1))
        )
    return broadcast_if_small(tiles.distinct())


def sum_weights_within_distance(
    sources: DataFrame, targets: DataFrame, distance: float
) -> DataFrame:
    """Add ``neighbors``, the total weight of the targets within ``distance``, to each source position."""
    totals = distance_join(sources, targets, distance, merge=True, summed=True)
    if sources is not targets:
        totals = _sum_neighbor_weights(
            totals.unionByName(sources.withColumn("near_weight", F.lit(0))),
            sources.columns,
        )
    return totals.withColumnRenamed("near_weight", "neighbors")


def neighbor_counts(points: DataFrame, distance: float) -> DataFrame:
    """Return ``id, neighbors``: the number of points or vectors within ``distance``, including the row itself."""
    check_distance(distance)
    if not is_planar(points):
        return vector_neighbor_counts(points, distance).select("id", "neighbors")
    points = materialize(points.select("id", "x", "y"))
    positions_df = materialize(positions(points))
    return expand_results_to_points(
        points,
        materialize(sum_weights_within_distance(positions_df, positions_df, distance)),
        positions_df,
    )


def probe_neighbor_counts(
    probes: DataFrame, points: DataFrame, distance: float
) -> DataFrame:
    """Add the ``neighbors`` count each probe would have if it were the only one added to ``points``."""
    check_distance(distance)
    probe_positions = materialize(positions(probes))
    counts = sum_weights_within_distance(
        probe_positions, materialize(positions(points)), distance
    ).drop("id")
    scored = join_results_by_key(probes, counts, ["x", "y"], probe_positions, "weight")
    return scored.select(*probes.columns, (F.col("neighbors") + 1).alias("neighbors"))


def close_position_pairs(points: DataFrame, distance: float) -> DataFrame:
    """Return the neighbour graph's edges (``position_a < position_b``) with ``distance`` and ``point_pairs``."""
    check_distance(distance)
    positions_df = materialize(positions(points))
    pairs = distance_join(positions_df, positions_df, distance, merge=False).filter(
        F.col("id") < F.col("near_id")
    )
    return pairs.select(
        F.col("id").alias("position_a"),
        F.col("near_id").alias("position_b"),
        F.col("gap").alias("distance"),
        (F.col("weight") * F.col("near_weight")).alias("point_pairs"),
    )
