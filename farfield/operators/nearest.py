"""Exact k-th nearest neighbour search in the plane, with no limit on the search radius.

Sources and targets are sorted together along a Z-order curve and split into blocks of bounded size.
Each source first searches its own block. The result is final (``is_settled``) if the search circle lies
within the block's Z-order range, which is the common case. The remaining sources traverse a bounding
box hierarchy, pruning boxes that cannot contain a closer target, and search the few candidate blocks left.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farfield.functions.arrays import pack, unpack
from farfield.functions.boxes import (
    merge_bounding_boxes,
    max_distance_to_box,
    min_distance_to_box,
    with_z_order,
)
from farfield.functions.geometry import ROUNDING_MARGIN
from farfield.operators.neighbors import positions
from farfield.plans.joins import join_results_by_key, visit_groups
from farfield.plans.ordering import number_runs, top_rows
from farfield.plans.staging import materialize, hint_join_strategy

BLOCK_ROWS = 2_500
LEAF_ROWS = 32
SOURCES_AT_ONCE = 256
FAN_OUT = 16
# Number of first-pass candidates per requested result when finding the most isolated positions.
TRIED_PER_WANTED = 32

_SOURCE_COLUMNS = ["id", "x", "y", "weight"]
_NEIGHBOR_SCHEMA = "id bigint, x double, y double, weight bigint, near_id bigint, near_weight bigint, gap double"
_NEIGHBOR_COLUMNS = ["near_id", "near_weight", "gap"]
_NEIGHBOR_LISTS_SCHEMA = (
    "id bigint, x double, y double, weight bigint, "
    "near_ids array<bigint>, near_weights array<bigint>, gaps array<double>"
)
_Z_ORDER_TYPE = "struct<whole: bigint, part: bigint>"

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def nearest_targets(points: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the id (``near_id``) and distance (``gap``) of each point's nearest target, or null if there is none."""
    sources = positions(points)
    nearest = find_kth_nearest_neighbors(positions(targets), 1, sources).drop("id")
    return join_results_by_key(
        points, nearest, ["x", "y"], sources, "weight", "left"
    ).select(*points.columns, "near_id", "gap")


def find_kth_nearest_neighbors(
    targets: DataFrame, k: int, sources: DataFrame | None = None
) -> DataFrame:
    """Add ``near_id`` and ``gap`` of the ``k``-th nearest target to each source. Sources default to the targets.

    Both inputs are ``id, x, y, weight`` positions. A target counts ``weight`` times, and ties are broken
    by lowest id. The result is empty if the total target weight is less than ``k``.
    """
    rows = targets.select(
        *_SOURCE_COLUMNS,
        F.lit(sources is None).alias("is_source"),
        F.lit(True).alias("is_target"),
    )
    if sources is not None:
        rows = rows.union(sources.select(*_SOURCE_COLUMNS, F.lit(True), F.lit(False)))
    return _search_knn_blocks(*_partition_into_blocks(rows), k)


def aggregate_nearest_neighbors(
    positions_df: DataFrame,
    k: int,
    digest: Callable[[DataFrame], DataFrame],
    within: float = math.inf,
) -> DataFrame:
    """Return one row per position, aggregating its nearest neighbours (including itself) with ``digest``.

    Neighbours are collected into ``near_ids, near_weights, gaps``, ordered by distance and then id, until their
    cumulative weight reaches ``k`` or the radius ``within`` is exhausted. ``digest`` replaces these arrays with
    its own columns before they are materialized or shuffled. Its batches usually contain nearby positions,
    and it must not rely on a row's arrays unless ``is_settled`` is true.
    """
    blocks, block_count = _partition_into_blocks(
        positions_df.selectExpr(
            *_SOURCE_COLUMNS, "true AS is_source", "true AS is_target"
        )
    )
    schema = f"{_NEIGHBOR_LISTS_SCHEMA}, bound double, first {_Z_ORDER_TYPE}, last {_Z_ORDER_TYPE}"
    in_block = materialize(
        digest(
            _flag_settled_sources(
                blocks.select("rows").mapInArrow(
                    _make_local_neighbor_lister(k, within), schema
                )
            )
        )
    )
    neighbors = _search_across_blocks(
        in_block.filter("NOT is_settled").select(*_SOURCE_COLUMNS, "bound"),
        blocks,
        block_count,
        k,
    )
    sorted_neighbors = F.sort_array(
        F.collect_list(F.struct("gap", "near_id", "near_weight"))
    ).alias("near")
    array_exprs = (f"near.{name} AS {name}s" for name in _NEIGHBOR_COLUMNS)
    cross_block = (
        neighbors.groupBy(*_SOURCE_COLUMNS)
        .agg(sorted_neighbors)
        .selectExpr(*_SOURCE_COLUMNS, *array_exprs, "true AS is_settled")
    )
    return (
        in_block.filter("is_settled")
        .drop("bound")
        .unionByName(materialize(digest(cross_block)))
        .drop("is_settled")
    )


def find_most_isolated_positions(
    positions_df: DataFrame, k: int, top_n: int
) -> DataFrame:
    """Return the ``top_n`` rows of :func:`find_kth_nearest_neighbors` by largest ``gap``, then lowest id.

    Adjacent rows in Z-order give a cheap upper bound on each position's k-NN distance. The positions with
    the highest bounds are searched first, followed by all whose bound is at least the smallest distance
    in that initial result. Positions in dense areas are never used as sources.
    """
    blocks, block_count = _partition_into_blocks(
        positions_df.selectExpr(
            *_SOURCE_COLUMNS, "true AS is_source", "true AS is_target"
        )
    )

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _unpack_blocks(batches):
            yield pa.record_batch({"bound": _compute_curve_bounds(block, k)})

    def search_top_n(min_bound: float) -> DataFrame:
        neighbors = _search_knn_blocks(blocks, block_count, k, min_bound)
        return materialize(
            top_rows(neighbors, [F.desc("gap"), "id"], top_n).drop("rank")
        )

    all_bounds = blocks.select("rows").mapInArrow(compute_bounds, "bound double")
    initial_cutoff = (
        top_rows(all_bounds, [F.desc("bound")], TRIED_PER_WANTED * top_n)
        .agg(F.min("bound"))
        .first()[0]
    )
    first_pass = search_top_n(initial_cutoff or 0.0)
    min_distance = first_pass.agg(F.min("gap")).first()[0]
    return (
        first_pass
        if min_distance is None or min_distance >= initial_cutoff
        else search_top_n(min_distance)
    )


def _search_knn_blocks(
    blocks: DataFrame, count: int, k: int, min_bound: float = 0.0
) -> DataFrame:
    """Find each source's ``k``-th nearest target, searching its own block first and other blocks if needed.

    ``min_bound`` skips sources whose distance bound is below it, and is valid only if all rows are targets.
    """
    schema = f"{_NEIGHBOR_SCHEMA}, first {_Z_ORDER_TYPE}, last {_Z_ORDER_TYPE}"
    in_block = blocks.select("rows").mapInArrow(
        _make_local_knn_search(k, min_bound), schema
    )
    columns = [*_SOURCE_COLUMNS, "near_id", "gap"]
    in_block = materialize(
        _flag_settled_sources(in_block.withColumn("bound", F.col("gap"))).select(
            *columns, "is_settled"
        )
    )
    cross_block = _search_across_blocks(
        in_block.filter("NOT is_settled").selectExpr(*_SOURCE_COLUMNS, "gap AS bound"),
        blocks,
        count,
        k,
    )
    return (
        in_block.filter("is_settled")
        .select(*columns)
        .union(cross_block.filter(F.col("reached") >= k).select(*columns))
    )


def _flag_settled_sources(found: DataFrame) -> DataFrame:
    """Replace the block's Z-order endpoints, ``first`` and ``last``, with an ``is_settled`` flag.

    The flag is true if the circle of radius ``bound`` lies strictly between the endpoints.
    """
    z_ranges = found.withColumn("reach", F.col("bound") * ROUNDING_MARGIN)
    z_ranges = with_z_order(
        with_z_order(z_ranges, "low", "x - reach", "y - reach"),
        "high",
        "x + reach",
        "y + reach",
    )
    return z_ranges.selectExpr(
        *found.drop("first", "last").columns,
        "first < low AND high < last AS is_settled",
    )


def _search_across_blocks(
    unsettled: DataFrame, blocks: DataFrame, count: int, k: int
) -> DataFrame:
    """Return each source's nearest targets across blocks until their cumulative weight (``reached``) covers ``k``."""
    routed_sources = _route_to_candidate_blocks(
        unsettled, blocks.drop("rows").filter("box_weight > 0"), count, k
    )
    candidates = visit_groups(
        routed_sources,
        blocks.select("box", "rows"),
        ["box"],
        _make_cross_block_search(k),
        _NEIGHBOR_SCHEMA,
    )
    distance_window = (
        Window.partitionBy("id")
        .orderBy("gap", "near_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = candidates.withColumn(
        "reached", F.sum("near_weight").over(distance_window)
    )
    return cumulative.filter(f"reached - near_weight < {k}")


def _partition_into_blocks(rows: DataFrame) -> tuple[DataFrame, int]:
    """Split rows into Z-ordered blocks and return one row per block, along with the block count.

    Each row has the block index (``box``), the serialized ``rows`` and the bounding box of the block's targets.
    """
    sort_keys = ["z.whole", "z.part", "x", "y"]
    partitioned = with_z_order(rows, "z").repartitionByRange(*sort_keys)
    schema = (
        "rows binary, x0 double, x1 double, y0 double, y1 double, box_weight bigint"
    )
    packed = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        _pack_blocks, schema
    )
    blocks, block_count = number_runs(
        packed.withColumn("run", F.spark_partition_id()), "run"
    )
    return blocks.withColumn("box", F.col("ordinal") - 1), block_count


def _route_to_candidate_blocks(
    sources: DataFrame, boxes: DataFrame, count: int, k: int
) -> DataFrame:
    """Pair each source with the blocks within its ``bound``. Any box with weight >= ``k`` can tighten the bound."""
    spans = [1]
    while spans[0] * FAN_OUT < count:
        spans.insert(0, spans[0] * FAN_OUT)
    frontier = sources.withColumn("box", F.lit(0).cast("bigint"))
    candidate_bound = F.least(
        "bound", F.when(F.col("box_weight") >= k, max_distance_to_box())
    )
    for span in spans:
        frontier = (
            frontier.withColumn(
                "box",
                F.expr(
                    f"explode(sequence(box * {FAN_OUT}, (box + 1) * {FAN_OUT} - 1))"
                ),
            )
            .join(
                hint_join_strategy(
                    merge_bounding_boxes(boxes, span), math.ceil(count / span)
                ),
                "box",
            )
            .filter(min_distance_to_box() <= F.col("bound"))
            .withColumn("bound", F.min(candidate_bound).over(Window.partitionBy("id")))
            .filter(min_distance_to_box() <= F.col("bound"))
            .select(*_SOURCE_COLUMNS, "bound", "box")
        )
    return frontier


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            x, y, weight = (
                block[name].filter(block["is_target"]).to_numpy()
                for name in ("x", "y", "weight")
            )
            box = {"x0": x.min(initial=np.inf), "x1": x.max(initial=-np.inf)}
            box |= {"y0": y.min(initial=np.inf), "y1": y.max(initial=-np.inf)}
            yield pa.RecordBatch.from_pylist(
                [{"rows": pack(block), **box, "box_weight": weight.sum()}]
            )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (unpack(rows) for batch in batches for rows in batch["rows"])


def _compute_curve_bounds(block: pa.RecordBatch, k: int) -> np.ndarray:
    """Return an upper bound on each row's k-NN distance, from the ``k`` consecutive rows starting or ending at it."""
    x = block["x"].to_numpy()
    y = block["y"].to_numpy()
    forward = backward = np.zeros(len(block))
    for step in range(1, min(k, len(block) + 1)):
        distances = _length(x[step:] - x[:-step], y[step:] - y[:-step])
        padding = np.full(step, np.inf)
        forward = np.maximum(forward, np.append(distances, padding))
        backward = np.maximum(backward, np.append(padding, distances))
    return np.minimum(forward, backward)


def _make_local_knn_search(k: int, min_bound: float) -> BatchFunction:
    """Build a ``mapInArrow`` function that finds each source's ``k``-th nearest target in its own block.

    ``gap`` is infinite if the block has too little target weight. Rows include the block's Z-order endpoints.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _unpack_blocks(batches):
            sources = block.filter(block["is_source"])
            targets = block.filter(block["is_target"])
            if min_bound:
                sources = sources.filter(_compute_curve_bounds(sources, k) >= min_bound)
            if not len(sources):
                continue
            if targets["weight"].to_numpy().sum() < k:
                targets = pa.record_batch(
                    {"id": [0], "x": [np.inf], "y": [np.inf], "weight": [k]}
                )
            neighbors = _search_nearest_targets(
                sources, targets, k, np.full(len(sources), np.inf)
            )
            yield from _add_block_endpoints(
                neighbors.filter(neighbors["reached"].to_numpy() >= k).drop_columns(
                    "reached"
                ),
                block,
            )

    return search


def _make_local_neighbor_lister(k: int, within: float) -> BatchFunction:
    """Build a ``mapInArrow`` function that lists each position's nearest neighbours in its own block.

    Rows include an upper ``bound`` on the distance to the true neighbours, and the block's Z-order endpoints.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _unpack_blocks(batches):
            [neighbors] = (
                _search_nearest_targets(block, block, k, np.full(len(block), within))
                .combine_chunks()
                .to_batches()
            )
            cumulative_weight = neighbors["reached"].to_numpy()
            offsets = np.append(
                np.flatnonzero(
                    cumulative_weight == neighbors["near_weight"].to_numpy()
                ),
                len(neighbors),
            )
            last_idx = offsets[1:] - 1
            columns = {name: block[name] for name in _SOURCE_COLUMNS}
            columns |= {
                f"{name}s": pa.ListArray.from_arrays(offsets, neighbors[name])
                for name in _NEIGHBOR_COLUMNS
            }
            columns["bound"] = np.where(
                cumulative_weight[last_idx] >= k,
                neighbors["gap"].to_numpy()[last_idx],
                within,
            )
            yield from _add_block_endpoints(pa.table(columns), block)

    return search


def _add_block_endpoints(
    found: pa.Table, block: pa.RecordBatch
) -> list[pa.RecordBatch]:
    for name, row_idx in {"first": 0, "last": len(block) - 1}.items():
        found = found.append_column(name, block["z"].take(np.full(len(found), row_idx)))
    return found.combine_chunks().to_batches()


def _make_cross_block_search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(source_table: pa.Table, block_table: pa.Table) -> pa.Table:
        block, [sources] = (
            unpack(block_table["rows"][0]),
            source_table.combine_chunks().to_batches(),
        )
        neighbors = _search_nearest_targets(
            sources, block.filter(block["is_target"]), k, sources["bound"].to_numpy()
        )
        return neighbors.drop_columns("reached")

    return search


def _search_nearest_targets(
    sources: pa.RecordBatch, targets: pa.RecordBatch, k: int, bounds: np.ndarray
) -> pa.Table:
    """Return each source's nearest targets within its bound, until the cumulative weight (``reached``) covers ``k``."""
    leaf_index = _LeafIndex(targets)
    result_batches = []
    ids = targets["id"].to_numpy()
    weights = targets["weight"].to_numpy()
    for start in range(0, len(sources), SOURCES_AT_ONCE):
        chunk = sources.select(_SOURCE_COLUMNS).slice(start, SOURCES_AT_ONCE)
        x = chunk["x"].to_numpy()[:, None]
        y = chunk["y"].to_numpy()[:, None]
        bound = np.fmin(
            bounds[start : start + SOURCES_AT_ONCE, None], leaf_index.bound(x, y, k)
        )
        source_idx, target_idx, distances = leaf_index.within(x, y, bound)

        order = np.lexsort((ids[target_idx], distances, source_idx))
        source_idx, target_idx, distances = (
            source_idx[order],
            target_idx[order],
            distances[order],
        )
        prior_weight = weights[target_idx].cumsum() - weights[target_idx]
        prior_weight -= prior_weight[np.searchsorted(source_idx, source_idx)]
        source_idx, target_idx, distances, prior_weight = (
            values[prior_weight < k]
            for values in (source_idx, target_idx, distances, prior_weight)
        )
        weight = weights[target_idx]
        columns = {
            "near_id": ids[target_idx],
            "near_weight": weight,
            "gap": distances,
            "reached": prior_weight + weight,
        }
        result_batches.append(
            pa.record_batch(
                {name: chunk[name].take(source_idx) for name in _SOURCE_COLUMNS}
                | columns
            )
        )
    return pa.Table.from_batches(result_batches)


class _LeafIndex:
    """Spatial index that splits a block's targets into small leaves with bounding boxes.

    Source coordinates must be passed as column vectors.
    """

    def __init__(self, targets: pa.RecordBatch):
        padding = (0, -len(targets) % LEAF_ROWS)
        self.xs = np.pad(targets["x"], padding, constant_values=np.nan).reshape(
            -1, LEAF_ROWS
        )
        self.ys = np.pad(targets["y"], padding, constant_values=np.nan).reshape(
            -1, LEAF_ROWS
        )
        self.x0, self.x1 = np.nanmin(self.xs, axis=1), np.nanmax(self.xs, axis=1)
        self.y0, self.y1 = np.nanmin(self.ys, axis=1), np.nanmax(self.ys, axis=1)

    def bound(self, x: np.ndarray, y: np.ndarray, k: int) -> np.ndarray:
        """Return the ``k``-th smallest distance in the best candidate leaves, or NaN if they have too few targets."""
        leaf_count = min(len(self.xs), math.ceil(k / LEAF_ROWS) + 1)
        if k > leaf_count * LEAF_ROWS:
            return np.full_like(x, np.nan)
        max_distances = _length(
            np.maximum(x - self.x0, self.x1 - x), np.maximum(y - self.y0, self.y1 - y)
        )
        leaf_idx = np.argpartition(max_distances, leaf_count - 1)[:, :leaf_count]
        distances = _length(
            x - self.xs[leaf_idx].reshape(len(x), -1),
            y - self.ys[leaf_idx].reshape(len(x), -1),
        )
        return np.sort(distances)[:, [k - 1]]

    def within(
        self, x: np.ndarray, y: np.ndarray, bound: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return source index, target index and distance for each pair within ``bound``, pruning leaves beyond it."""
        source_idx, leaf_idx = np.nonzero(
            _length(x - x.clip(self.x0, self.x1), y - y.clip(self.y0, self.y1)) <= bound
        )
        distances = _length(
            x[source_idx] - self.xs[leaf_idx], y[source_idx] - self.ys[leaf_idx]
        )
        pair_idx, offset = np.nonzero(distances <= bound[source_idx])
        return (
            source_idx[pair_idx],
            leaf_idx[pair_idx] * LEAF_ROWS + offset,
            distances[pair_idx, offset],
        )


def _length(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    return np.sqrt(dx * dx + dy * dy)
