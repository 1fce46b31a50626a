"""Exact neighbor counts in any number of dimensions.

Vectors are deduplicated, and the space is partitioned into tiles along its highest-variance axes.
Sparse tiles are joined directly. Dense tiles, which in high dimensions may hold all the data, are split
randomly into parts of bounded size and compared by matrix multiplication. When only outliers are needed,
vectors are compared with progressively more parts of their tiles and pruned once their running count
exceeds the limit, so only the remaining candidates need a full scan (based on Bay and Schwabacher 2003).

A query vector is shuffled only to a tile's first few blocks. For the other blocks, the remaining
candidates are broadcast in bounded chunks, which avoids shuffling the materialized table.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.functions.arrays import distances, to_matrix
from farfield.functions.draws import salt_bucket
from farfield.functions.geometry import grid_index, grid_indexes_within, length
from farfield.plans.joins import join_results_by_key, visit_groups
from farfield.plans.ordering import fetch_in_chunks
from farfield.plans.staging import broadcast_if_nonempty, materialize

MAX_AXES = 8
SPARSE_TILE = 512
PART_VECTORS = 2_048
PART_GROWTH = 8
BLOCK_VECTORS = 8_192
VISITED_PARTS = 64
SHIPPED_VALUES = 1 << 22
PRODUCT_ROWS = 128
UNROLLED_DIMS = 16

_MATCH_COUNT_SCHEMA = "id bigint, found bigint"


class _Tiling:
    """Hypercube tiles over the highest-variance axes, sized so a search ball overlaps fewer than three on average."""

    def __init__(self, vectors: DataFrame, distance: float):
        values = vectors.select(F.posexplode("coords").alias("axis", "value"))
        stddevs = dict(values.groupBy("axis").agg(F.stddev_pop("value")).collect())
        top_axes = sorted(stddevs, key=stddevs.get, reverse=True)[:MAX_AXES]
        self.dims = len(stddevs)
        self.axes = [axis for axis in top_axes if stddevs[axis] > 2 * distance]
        self._distance = distance
        self._side = 2 * distance * len(self.axes)

    def _value(self, axis: int) -> Column:
        # The offset keeps common values such as 0 away from tile boundaries.
        return F.col("coords")[axis] + self._side * 0.47

    def home(self) -> Column:
        return F.xxhash64(
            F.size("coords"),
            *(grid_index(self._value(axis), self._side) for axis in self.axes),
        )

    def visits(self, vectors: DataFrame) -> DataFrame:
        """Return ``id, coords, tile`` for each vector and each tile that its search ball overlaps."""
        queries = vectors.select("id", "coords")
        for axis in self.axes:
            tile_indices = grid_indexes_within(
                self._value(axis), self._distance, self._side
            )
            queries = queries.withColumn(f"index_{axis}", F.explode(tile_indices))
        tile = F.xxhash64(F.size("coords"), *(f"index_{axis}" for axis in self.axes))
        return queries.select("id", "coords", tile.alias("tile"))


def vector_neighbor_counts(
    vectors: DataFrame, distance: float, max_neighbors: int | None = None
) -> DataFrame:
    """Add a ``neighbors`` count to each vector, dropping those that exceed ``max_neighbors`` if it is given."""
    unique_vectors = materialize(
        vectors.groupBy("coords").agg(
            F.count("*").alias("weight"), F.min("id").alias("id")
        )
    )
    tiling = _Tiling(unique_vectors, distance)
    targets = unique_vectors.withColumn("tile", tiling.home())
    tile_sizes = targets.groupBy("tile").agg(F.count("*").alias("size"))
    dense_tiles = broadcast_if_nonempty(
        tile_sizes.filter(F.col("size") > (SPARSE_TILE if tiling.axes else 0))
    )
    within_limit = (
        F.lit(True)
        if max_neighbors is None
        else F.greatest("weight", "neighbors") <= max_neighbors
    )

    def accumulate_and_prune(
        candidates: DataFrame, match_counts: DataFrame
    ) -> DataFrame:
        totals = candidates.join(
            match_counts.groupBy("id").agg(F.sum("found").alias("found")), "id", "left"
        )
        return (
            totals.withColumn("neighbors", F.col("neighbors") + F.zeroifnull("found"))
            .drop("found")
            .filter(within_limit)
        )

    candidates, sparse_targets = (
        unique_vectors.withColumn("neighbors", F.lit(0).cast("bigint")).filter(
            within_limit
        ),
        targets,
    )
    if dense_tiles is not None:
        sparse_targets = targets.join(dense_tiles, "tile", "left_anti")
        parts = F.ceil(F.col("size") / PART_VECTORS)
        dense_targets = targets.join(dense_tiles, "tile").select(
            "tile", salt_bucket(parts, "id").alias("part"), "weight", "coords"
        )
        for start, stop in _iter_part_ranges(
            dense_tiles.agg(F.max(parts)).first()[0],
            can_drop_out=max_neighbors is not None,
        ):
            queries = (
                tiling.visits(candidates)
                .join(dense_tiles, "tile")
                .filter(parts > start)
                .drop("size")
            )
            pass_targets = dense_targets.filter(F.col("part").between(start, stop - 1))
            if start < VISITED_PARTS:
                match_counts = _count_by_block_replication(
                    queries, pass_targets, range(start, stop), distance
                )
            else:
                match_counts = _count_by_chunked_broadcast(
                    queries, pass_targets, distance, tiling.dims
                )
            candidates = materialize(accumulate_and_prune(candidates, match_counts))
    if tiling.axes:
        candidates = accumulate_and_prune(
            candidates,
            _join_tiles(
                tiling.visits(candidates), sparse_targets, distance, tiling.dims
            ),
        )
    return join_results_by_key(
        vectors, candidates.drop("id"), ["coords"], unique_vectors, "weight"
    ).select(*vectors.columns, "neighbors")


def _iter_part_ranges(parts: int, can_drop_out: bool) -> Iterator[tuple[int, int]]:
    """Return disjoint part ranges covering the largest tile, split more finely if vectors can be pruned."""
    boundaries = {0, VISITED_PARTS, parts}
    if can_drop_out:
        boundaries |= {PART_GROWTH**power for power in range(parts.bit_length())}
    return pairwise(sorted(boundary for boundary in boundaries if boundary <= parts))


def _join_tiles(
    queries: DataFrame, targets: DataFrame, distance: float, dims: int
) -> DataFrame:
    """Join queries to targets on tile, returning ``id, found`` for each pair within ``distance``."""
    renamed_targets = targets.select(
        "tile", F.col("coords").alias("near"), F.col("weight").alias("found")
    )
    if dims <= UNROLLED_DIMS:
        pair_distance = length(
            *(F.expr(f"coords[{axis}] - near[{axis}]") for axis in range(dims))
        )
    else:
        squared_diffs = F.zip_with("coords", "near", lambda a, b: (a - b) * (a - b))
        pair_distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
    return queries.join(renamed_targets.hint("merge"), "tile").filter(
        pair_distance <= distance
    )


def _count_by_block_replication(
    queries: DataFrame, targets: DataFrame, parts: range, distance: float
) -> DataFrame:
    """Compute ``id, found`` by replicating each query to every block formed from the given ``parts`` of its tile."""
    num_blocks = math.ceil(len(parts) * PART_VECTORS / BLOCK_VECTORS)
    replicated_queries = queries.withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_blocks - 1)))
    )
    targets = targets.withColumn("block", F.col("part") % num_blocks)
    return visit_groups(
        replicated_queries,
        targets,
        ["tile", "block"],
        _make_block_counter(distance),
        _MATCH_COUNT_SCHEMA,
    )


def _count_by_chunked_broadcast(
    queries: DataFrame, targets: DataFrame, distance: float, dims: int
) -> DataFrame:
    """Compute ``id, found`` by sending the queries to every task in bounded chunks. Only counts are shuffled."""
    count_matches = _make_block_counter(distance)

    def count_chunk_matches(chunk: pa.Table) -> DataFrame:
        def count_partition_matches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tile in np.intersect1d(chunk["tile"], batch["tile"]):
                    in_tile = pc.field("tile") == tile
                    yield from count_matches(
                        chunk.filter(in_tile), batch.filter(in_tile)
                    ).to_batches()

        return materialize(
            targets.mapInArrow(count_partition_matches, _MATCH_COUNT_SCHEMA)
            .groupBy("id")
            .agg(F.sum("found").alias("found"))
        )

    return reduce(
        DataFrame.union,
        map(
            count_chunk_matches,
            fetch_in_chunks(queries, ["tile", "id"], SHIPPED_VALUES // dims + 1),
        ),
    )


def _make_block_counter(distance: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def count_matches(queries: pa.Table, block: pa.Table) -> pa.Table:
        left = to_matrix(queries["coords"])
        right = to_matrix(block["coords"])
        weights = block["weight"].to_numpy()
        match_counts = np.zeros(len(left), dtype=np.int64)
        for start in range(0, len(left), PRODUCT_ROWS):
            left_indices, right_indices = _find_pairs_within_distance(
                left[start : start + PRODUCT_ROWS], right, distance
            )
            np.add.at(match_counts, start + left_indices, weights[right_indices])
        return pa.table({"id": queries["id"], "found": match_counts})

    return count_matches


def _find_pairs_within_distance(
    left: np.ndarray, right: np.ndarray, distance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs within ``distance``. Pairs within rounding error of it are rechecked directly."""
    left_sq_norms = np.einsum("ij,ij->i", left, left)
    right_sq_norms = np.einsum("ij,ij->i", right, right)
    tolerance = 4 * (left.shape[1] + 4) * np.finfo(float).eps
    lower_bounds = left @ (-2 * right.T)
    lower_bounds += (1 - tolerance) * left_sq_norms[:, None]
    lower_bounds += (1 - tolerance) * right_sq_norms
    left_indices, right_indices = np.nonzero(lower_bounds <= distance**2)
    upper_bounds = lower_bounds[left_indices, right_indices] + 2 * tolerance * (
        left_sq_norms[left_indices] + right_sq_norms[right_indices]
    )
    is_match = upper_bounds < distance**2
    is_match[~is_match] = (
        distances(left[left_indices[~is_match]], right[right_indices[~is_match]])
        <= distance
    )
    return left_indices[is_match], right_indices[is_match]
