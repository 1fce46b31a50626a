"""Distance join for dense regions where an all-pairs comparison within a tile is too expensive.

Targets are sorted along a Z-order curve and split into equal-sized blocks, which are indexed by a bounding
box hierarchy. Each source descends the hierarchy, with one join per level, to the few blocks on the boundary
of its search radius, and is compared with each inside a task. Rows per join key and task sizes stay bounded
at any density.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.boxes import (
    box_diagonal,
    merge_bounding_boxes,
    max_distance_to_box,
    min_distance_to_box,
    with_z_order,
)
from farfield.plans.joins import visit_groups
from farfield.plans.ordering import number_rows
from farfield.plans.staging import materialize, shuffle_partitions, hint_join_strategy

FAN_OUT = 16
# Number of bounding box levels that one block replaces.
BLOCK_LEVELS = 3
SOURCES_AT_ONCE = 256


def crowd_join(
    sources: DataFrame,
    targets: DataFrame,
    distance: float,
    merge: bool,
    summed: bool = False,
) -> DataFrame:
    """Join each source to the ``id, x, y, weight`` targets within ``distance``, adding ``near_id, near_weight, gap``.

    With ``merge``, a box that lies entirely within ``distance`` and whose diagonal does not exceed it is
    returned as one row with its lowest id and total weight. Only boxes on the boundary of the search
    radius are expanded, so the cost per source is roughly the square root of its neighbor count.

    With ``summed``, a source's matches in a block are aggregated into one row that reports only ``near_weight``.
    """
    sorted_targets, num_targets = number_rows(
        with_z_order(targets, "z"), ["z", "x", "y"]
    )
    block_rows = FAN_OUT**BLOCK_LEVELS
    block_targets = sorted_targets.selectExpr(
        f"(ordinal - 1) div {block_rows} AS parent", "id", "x", "y", "weight"
    )
    corners = (f"{axis} AS {axis}{end}" for axis in "xy" for end in "01")
    point_boxes = sorted_targets.selectExpr(
        "ordinal - 1 AS box", "id AS box_id", "weight AS box_weight", *corners
    )
    min_id = F.min("box_id").alias("box_id")
    blocks = materialize(merge_bounding_boxes(point_boxes, block_rows, min_id))
    num_blocks = math.ceil(num_targets / block_rows)
    spans = [1]
    while spans[0] * FAN_OUT**2 < num_blocks:
        spans.insert(0, spans[0] * FAN_OUT)

    last_root = max(num_blocks - 1, 0) // (spans[0] * FAN_OUT)
    frontier = materialize(
        sources.repartition(shuffle_partitions(sources.sparkSession), "x", "y")
    )
    frontier = frontier.withColumn(
        "parent", F.expr(f"explode(sequence(0L, {last_root}))")
    )
    matches = []
    columns = [
        *sources.columns,
        "box_id AS near_id",
        "box_weight AS near_weight",
        "gap",
    ]
    for span in spans:
        level = merge_bounding_boxes(blocks, span, min_id).withColumn(
            "parent", F.expr(f"box div {FAN_OUT}")
        )
        candidates = frontier.join(
            hint_join_strategy(level, math.ceil(num_blocks / span)), "parent"
        )
        candidates = candidates.withColumn("gap", min_distance_to_box()).filter(
            F.col("gap") <= distance
        )
        if merge:
            is_merged = (
                max_distance_to_box()
                if summed
                else F.greatest(max_distance_to_box(), box_diagonal())
            ) <= distance
            matches.append(candidates.filter(is_merged).selectExpr(*columns))
            candidates = candidates.filter(~is_merged)
        frontier = candidates.select(*sources.columns, F.col("box").alias("parent"))
    schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in candidates.selectExpr(*columns).dtypes
    )
    search = _search_block(sources.columns, distance, merge, summed)
    return reduce(
        DataFrame.union,
        [*matches, visit_groups(frontier, block_targets, ["parent"], search, schema)],
    )


def _search_block(
    columns: Sequence[str], distance: float, merge: bool, summed: bool
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(sources: pa.Table, targets: pa.Table) -> pa.Table:
        rows, is_valid = _partition_into_leaves(
            targets["x"].to_numpy(), targets["y"].to_numpy()
        )
        ids, xs, ys, weights = (
            targets[name].to_numpy()[rows] for name in ("id", "x", "y", "weight")
        )
        weights = weights * is_valid
        x0 = xs.min(axis=1)
        x1 = xs.max(axis=1)
        y0 = ys.min(axis=1)
        y1 = ys.max(axis=1)
        leaf_ids = ids.min(axis=1)
        leaf_weights = weights.sum(axis=1)
        can_merge = summed | (merge & (_length(x1 - x0, y1 - y0) <= distance))
        results = []
        for batch in (
            sources.select(columns).combine_chunks().to_batches(SOURCES_AT_ONCE)
        ):
            x = batch["x"].to_numpy()[:, None]
            y = batch["y"].to_numpy()[:, None]
            box_dists = _length(x - x.clip(x0, x1), y - y.clip(y0, y1))
            is_merged = can_merge & (
                _length(np.maximum(x - x0, x1 - x), np.maximum(y - y0, y1 - y))
                <= distance
            )
            source, leaf = np.nonzero((box_dists <= distance) & ~is_merged)
            dists = _length(x[source] - xs[leaf], y[source] - ys[leaf])
            if summed:
                totals = is_merged @ leaf_weights
                np.add.at(
                    totals, source, (weights[leaf] * (dists <= distance)).sum(axis=1)
                )
                neighbors = (
                    pa.nulls(len(batch), targets["id"].type),
                    totals,
                    pa.nulls(len(batch), pa.float64()),
                )
            else:
                (pair, slot), (merged_source, merged_leaf) = np.nonzero(
                    (dists <= distance) & is_valid[leaf]
                ), np.nonzero(is_merged)
                point_matches = (
                    ids[leaf[pair], slot],
                    weights[leaf[pair], slot],
                    dists[pair, slot],
                )
                neighbors = map(
                    np.append,
                    point_matches,
                    (
                        leaf_ids[merged_leaf],
                        leaf_weights[merged_leaf],
                        box_dists[merged_source, merged_leaf],
                    ),
                )
                batch = batch.take(np.append(source[pair], merged_source))
            results.append(
                pa.table(
                    [*batch.columns, *neighbors],
                    [*columns, "near_id", "near_weight", "gap"],
                )
            )
        return pa.concat_tables(results)

    return search


def _partition_into_leaves(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Partition points into compact, equal-sized leaves by splitting along x and then y.

    Returns the row indices of each leaf and a mask that is false for padding.
    """
    num_splits = math.ceil(len(x) ** 0.25)
    slots = np.arange(num_splits**2 * math.ceil(len(x) / num_splits**2)).reshape(
        num_splits, -1
    )
    x_order = np.argsort(x)
    y_order = np.argsort(y[x_order.take(slots, mode="clip")], axis=1)
    slots = np.take_along_axis(slots, y_order, axis=1).reshape(num_splits**2, -1)
    slots = slots[(slots < len(x)).any(axis=1)]
    is_valid = slots < len(x)
    return (
        x_order[np.where(is_valid, slots, slots.min(axis=1, keepdims=True))],
        is_valid,
    )


def _length(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    return np.sqrt(dx * dx + dy * dy, dtype=np.float64)
