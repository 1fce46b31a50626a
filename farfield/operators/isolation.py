"""Ranking and explaining outliers by their nearest neighbours.

A point's isolation is the distance to its ``max_neighbors``-th nearest neighbour, excluding itself.
The point is an outlier if and only if the distance threshold is below its isolation.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farfield.operators.nearest import (
    find_most_isolated_positions,
    aggregate_nearest_neighbors,
    find_kth_nearest_neighbors,
    nearest_targets,
)
from farfield.operators.neighbors import positions
from farfield.operators.outliers import mark_outliers
from farfield.parameters import check_count
from farfield.plans import joins
from farfield.plans.aggregates import aggregate_to_rows
from farfield.plans.ordering import top_rows
from farfield.plans.staging import (
    broadcast_if_small,
    materialize,
    materialize_and_count,
)

BIN_GROWTH = 1.005


def nearest_inliers(
    points: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return ``id, inlier_id, distance`` for each outlier; the last two are null if there are no inliers."""
    marked = materialize(
        mark_outliers(points.select("id", "x", "y"), distance, max_neighbors)
    )
    matches = nearest_targets(
        marked.where("is_outlier"), marked.where("NOT is_outlier")
    )
    return matches.selectExpr("id", "near_id AS inlier_id", "gap AS distance")


def most_isolated_points(
    points: DataFrame, max_neighbors: int, count: int
) -> DataFrame:
    """Return ``id, x, y, isolation, rank`` for the ``count`` most isolated points, breaking ties by lowest id."""
    check_count("count", count)
    check_count("max_neighbors", max_neighbors)
    top_positions = find_most_isolated_positions(
        positions(points), max_neighbors + 1, count
    )
    top_positions = top_positions.selectExpr("x", "y", "gap AS isolation")
    candidates = points.join(broadcast_if_small(top_positions), ["x", "y"]).select(
        "id", "x", "y", "isolation"
    )
    return top_rows(candidates, [F.desc("isolation"), "id"], count)


def local_outlier_factors(points: DataFrame, neighbors: int) -> DataFrame:
    """Compute each point's local outlier factor (Breunig et al. 2000), returning ``id, reach, factor``.

    Points are deduplicated by position. ``reach`` is the k-distance for k = ``neighbors``, with ties
    broken by lowest id. A position's spread is its mean reachability distance, where each distance is
    at least that neighbour's reach. ``factor`` is the mean ratio of its spread to its neighbours'. Both
    outputs are null if there are too few positions; ``factor`` is also null if a neighbour's spread is 0.
    """
    check_count("neighbors", neighbors, 1)
    unique_positions, num_positions = materialize_and_count(positions(points))
    if num_positions <= neighbors:
        return points.selectExpr(
            "id", "double(NULL) AS reach", "double(NULL) AS factor"
        )
    unweighted = unique_positions.withColumn("weight", F.lit(1).cast("bigint"))
    partial_sums = aggregate_nearest_neighbors(
        unweighted, neighbors + 1, partial(_sum_close_neighbors, neighbors)
    )

    def add_missing_terms(
        sum_col: str, pending_col: str, lookup: DataFrame, term: Column, *keep_cols: str
    ) -> DataFrame:
        """Add ``term`` to ``sum_col`` for each neighbour in ``pending_col``. The sum is null if any term is null."""
        pending = partial_sums.select("id", F.inline(pending_col)).join(
            lookup.withColumnRenamed("id", "near_id"), "near_id"
        )
        pending_sums = pending.groupBy("id").agg(
            F.when(F.count(term) == F.count("*"), F.sum(term)).alias("rest")
        )
        updated = (
            partial_sums.where(F.size(pending_col) > 0)
            .join(pending_sums, "id")
            .withColumn(sum_col, F.col(sum_col) + F.col("rest"))
        )
        return (
            partial_sums.where(F.size(pending_col) == 0)
            .select("id", sum_col, *keep_cols)
            .union(updated.select("id", sum_col, *keep_cols))
        )

    spreads = add_missing_terms(
        "spread",
        "far_reaches",
        partial_sums.select("id", "reach"),
        F.greatest("gap", "reach") / neighbors,
    )
    spreads = materialize(spreads)
    density_term = F.try_divide(F.lit(1 / neighbors), "spread")
    passthrough_cols = ["x", "y", "reach", "spread", "far_reaches"]
    scores = add_missing_terms(
        "density", "far_spreads", spreads, density_term, *passthrough_cols
    )
    updated_scores = (
        scores.where(F.size("far_reaches") > 0).drop("spread").join(spreads, "id")
    )
    scores = scores.where(F.size("far_reaches") == 0).unionByName(updated_scores)
    skewed_positions = broadcast_if_small(
        unique_positions.where(F.col("weight") > joins.LANE_ROWS).drop("id")
    )
    scored = scores.join(skewed_positions, ["x", "y"], "left")
    scored = scored.selectExpr(
        "x", "y", "coalesce(weight, 1) AS weight", "reach", "spread * density AS factor"
    )
    return joins.join_results_by_key(
        points, scored, ["x", "y"], unique_positions, "weight"
    ).select("id", "reach", "factor")


def _sum_close_neighbors(neighbors: int, lists: DataFrame) -> DataFrame:
    """Replace the neighbour lists with ``reach`` and batch-local partial sums of ``spread`` and ``density``.

    The density is the mean inverse spread of the neighbours. Neighbours whose terms are unavailable in
    the batch are listed in ``far_reaches`` and ``far_spreads``, so only those require a join.
    """
    passthrough = lists.drop("near_ids", "near_weights", "gaps")
    passthrough_cols = passthrough.columns

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A list may be short if is_settled is false. It is padded with the values after it and never used.
            flat_indices = batch["gaps"].offsets.to_numpy()[:-1, None] + np.arange(
                neighbors + 1
            )
            ids, distances = (
                batch[name].values.to_numpy().take(flat_indices, mode="clip")
                for name in ("near_ids", "gaps")
            )
            non_self_indices = np.argsort(
                ids == batch["id"].to_numpy()[:, None], axis=1, kind="stable"
            )[:, :neighbors]
            ids = np.take_along_axis(ids, non_self_indices, axis=1)
            distances = np.take_along_axis(distances, non_self_indices, axis=1)
            neighbor_rows = (
                pc.index_in(ids.ravel(), value_set=batch["id"])
                .fill_null(-1)
                .to_numpy()
                .reshape(ids.shape)
            )
            has_reach = (neighbor_rows >= 0) & batch["is_settled"].to_numpy(
                zero_copy_only=False
            )[neighbor_rows]
            has_spread = has_reach & has_reach.all(axis=1)[neighbor_rows]
            spread = (
                np.maximum(distances, distances[neighbor_rows, -1]) * has_reach
            ).mean(axis=1)
            density = np.where(
                has_spread, 1 / np.where(spread > 0, spread, np.nan)[neighbor_rows], 0
            ).mean(axis=1)
            outputs = {
                "reach": distances[:, -1],
                "spread": spread,
                "density": pa.array(density, from_pandas=True),
            }
            outputs["far_reaches"] = _masked_struct_lists(
                ~has_reach, near_id=ids, gap=distances
            )
            outputs["far_spreads"] = _masked_struct_lists(~has_spread, near_id=ids)
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_cols} | outputs
            )

    pending_schema = "far_reaches array<struct<near_id: bigint, gap: double>>, far_spreads array<struct<near_id: bigint>>"
    schema = ", ".join(f"{name} {dtype}" for name, dtype in passthrough.dtypes)
    return lists.mapInArrow(
        compute_partial_sums,
        f"{schema}, reach double, spread double, density double, {pending_schema}",
    )


def _masked_struct_lists(mask: np.ndarray, **matrices: np.ndarray) -> pa.Array:
    """Build one list of structs per row from the matrix entries selected by ``mask``."""
    entries = pa.StructArray.from_arrays(
        [matrix[mask] for matrix in matrices.values()], list(matrices)
    )
    return pa.ListArray.from_arrays(np.append(0, mask.sum(axis=1).cumsum()), entries)


def distance_for_outlier_share(
    points: DataFrame, max_neighbors: int, percents: Sequence[int]
) -> DataFrame:
    """Return ``target_percent, points, d``, where at most that percentage of points are outliers at distance ``d``.

    Isolation values are counted in logarithmic bins (under 100,000 for doubles), so ``d`` is at
    most 0.5% above the smallest such distance. It is null if there are so few points that
    all are outliers at any distance.
    """
    check_count("max_neighbors", max_neighbors)
    if not percents or not all(percent in range(100) for percent in percents):
        raise ValueError(
            f"percents must be whole numbers from 0 to 99, got {percents!r}"
        )
    unique_positions = materialize(positions(points))
    total = unique_positions.agg(F.zeroifnull(F.sum("weight"))).first()[0]
    bins = (
        find_kth_nearest_neighbors(unique_positions, max_neighbors + 1)
        .groupBy(F.floor(F.log("gap") / math.log(BIN_GROWTH)))
        .agg(F.max("gap").alias("d"), F.sum("weight").alias("weight"))
        .withColumn("outliers", total - F.sum("weight").over(Window.orderBy("d")))
    )
    threshold_aggs = (
        F.struct(
            F.lit(percent).alias("target_percent"),
            F.lit(total).cast("bigint").alias("points"),
            F.min(
                F.when(F.col("outliers") <= percent * total // 100, F.col("d"))
            ).alias("d"),
        )
        for percent in percents
    )
    return aggregate_to_rows(bins, threshold_aggs)
