"""Farthest-first traversal for groups of any size, with results identical to the sequential algorithm.

A group known to be small is traversed in a single task. A larger group stays distributed
across the cluster and is solved by iteratively proposing and verifying centers:

1. Traverse a small candidate pool of the group's points to get a proposed sequence of centers.
2. In one pass over all points, find the farthest points from every prefix of the proposal.
3. Add them to the pool. If its traversal is unchanged, the proposal is exact for the whole group.

Each pass finalizes at least one more center and usually many, whereas the naive approach needs
one pass per center.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.arrays import (
    distances,
    coalesce_batches,
    pack,
    to_matrix,
    unpack,
)
from farfield.functions.draws import salt_bucket, uniform
from farfield.functions.geometry import coordinates, is_planar
from farfield.parameters import check_count
from farfield.plans.ordering import top_rows
from farfield.plans.staging import (
    broadcast_if_nonempty,
    materialize,
    materialize_and_count,
    hint_join_strategy,
)

TASK_POINTS = 100_000
MIN_SLICES = 32
CANDIDATES_PER_CHUNK = 16
NOMINEES_PER_STEP = 128
BROADCAST_PROPOSALS = 2_000

_CENTERS_SCHEMA = "id bigint, coords array<double>, rank int, radius double"


class _StopCondition(NamedTuple):
    """Stop after ``picks`` centers, or once the radius is at most the initial radius divided by ``shrink``."""

    picks: float
    shrink: float

    def reached(self, radii: list[float]) -> bool:
        return len(radii) >= self.picks or radii[-1] <= radii[0] / self.shrink


def farthest_first(
    points: DataFrame,
    k: int,
    seed: int | None = None,
    by: Sequence[str] = (),
    largest_group: float = math.inf,
) -> DataFrame:
    """Select ``k`` well-separated points or vectors from each group as centers. Tolerates duplicate rows.

    The first center is the row with the lowest id, or a random row if ``seed`` is given. Each subsequent
    center is the row farthest from its nearest existing center, with ties broken by lowest id. A group
    with fewer than ``k`` distinct positions yields one center per position.

    Returns ``by``, ``rank``, ``id``, the coordinates, and the covering ``radius`` of the centers up
    to that rank. Passing ``largest_group``, a known upper bound on rows per group, can avoid a count.
    """
    check_count("k", k, 1)
    return _traverse_groups(
        points, _StopCondition(k, math.inf), seed, by, largest_group
    )


def farthest_first_until(
    points: DataFrame, shrink: float, seed: int | None = None
) -> DataFrame:
    """Like :func:`farthest_first`, but select centers until the initial radius is reduced by a factor of ``shrink``."""
    if not 1 <= shrink < math.inf:
        raise ValueError(f"shrink must be finite and at least 1, got {shrink!r}")
    return _traverse_groups(
        points, _StopCondition(math.inf, shrink), seed, (), math.inf
    )


def farthest_first_per_partition(
    points: DataFrame, k: int, seed: int | None = None
) -> DataFrame:
    """Run :func:`farthest_first` locally on each partition, in one pass and without a shuffle.

    A partition with more than ``TASK_POINTS`` rows is traversed in chunks of about that size.
    """
    check_count("k", k, 1)
    rows = _to_traversal_input(points, seed, ())
    traverse = _make_table_traversal(_StopCondition(k, math.inf))

    def traverse_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            centers
            for chunk in coalesce_batches(batches, TASK_POINTS)
            for centers in traverse(chunk).to_batches()
        )

    return _to_traversal_output(
        rows.mapInArrow(traverse_chunks, _schema_with_group(rows, _CENTERS_SCHEMA)),
        points,
        (),
    )


def _traverse_groups(
    points: DataFrame,
    stop: _StopCondition,
    seed: int | None,
    by: Sequence[str],
    largest_group: float,
) -> DataFrame:
    rows = _to_traversal_input(points, seed, by)
    if largest_group <= TASK_POINTS:
        return _to_traversal_output(_traverse_in_task(rows, stop), points, by)
    return _to_traversal_output(
        _traverse_per_group(rows, stop) if by else _traverse_ungrouped(rows, stop),
        points,
        by,
    )


def _to_traversal_input(
    points: DataFrame, seed: int | None, by: Sequence[str]
) -> DataFrame:
    # Wrapping the group keys in a struct makes joins null-safe. The cast makes all its fields nullable.
    group_key = (
        F.struct(*by).cast(points.select(*by).schema.simpleString())
        if by
        else F.lit(True)
    )
    return points.select(
        group_key.alias("group"),
        F.col("id").cast("bigint"),
        coordinates(points).cast("array<double>").alias("coords"),
        (F.lit(0.0) if seed is None else uniform(seed, "start", "id")).alias("luck"),
    )


def _to_traversal_output(
    centers: DataFrame, points: DataFrame, by: Sequence[str]
) -> DataFrame:
    coord_cols = (
        [F.col("coords")[0].alias("x"), F.col("coords")[1].alias("y")]
        if is_planar(points)
        else ["coords"]
    )
    return centers.select(
        *(F.col("group")[name].alias(name) for name in by),
        "rank",
        "id",
        *coord_cols,
        "radius",
    )


def _traverse_ungrouped(rows: DataFrame, stop: _StopCondition) -> DataFrame:
    if rows.count() <= TASK_POINTS:
        return _traverse_in_task(rows, stop)
    return _traverse_in_passes(
        rows.mapInArrow(_pack_batches, _schema_with_group(rows, "rows binary")), stop
    )


def _traverse_per_group(rows: DataFrame, stop: _StopCondition) -> DataFrame:
    large_groups = broadcast_if_nonempty(
        rows.groupBy("group").count().filter(F.col("count") > TASK_POINTS)
    )
    if large_groups is None:
        return _traverse_in_task(rows, stop)
    num_slices = F.greatest(F.ceil(F.col("count") / TASK_POINTS), F.lit(MIN_SLICES))
    # Include the input partition id in the salt so that a heavily duplicated row is also spread across slices.
    salted = (
        rows.join(large_groups, "group")
        .withColumn("slice", salt_bucket(num_slices, "id", F.spark_partition_id()))
        .drop("count")
    )
    chunks = salted.groupBy("group", "slice").applyInArrow(
        _pack_batches, _schema_with_group(rows, "rows binary")
    )
    large_group_centers = _traverse_in_passes(chunks, stop)
    return large_group_centers.unionByName(
        _traverse_in_task(rows.join(large_groups, "group", "left_anti"), stop)
    )


def _schema_with_group(rows: DataFrame, columns: str) -> str:
    return f"`group` {rows.schema['group'].dataType.simpleString()}, {columns}"


def _traverse_in_task(rows: DataFrame, stop: _StopCondition) -> DataFrame:
    return rows.groupBy("group").applyInArrow(
        _make_table_traversal(stop), _schema_with_group(rows, _CENTERS_SCHEMA)
    )


def _make_table_traversal(stop: _StopCondition) -> Callable[[pa.Table], pa.Table]:
    def traverse(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        center_indices, radii = _traverse_matrix(
            to_matrix(group["coords"]), group["luck"].to_numpy(), stop
        )
        return _add_rank_and_radius(
            group.take(center_indices).drop_columns("luck"), radii
        )

    return traverse


def _traverse_in_passes(chunks: DataFrame, stop: _StopCondition) -> DataFrame:
    """Propose and verify centers until every group in the packed ``chunks`` has converged."""
    chunks = materialize(chunks)
    point_schema = "id bigint, coords array<double>, luck double"
    candidate_schema = _schema_with_group(
        chunks, f"{point_schema}, step int, score double"
    )
    pool_schema = _schema_with_group(
        chunks, f"{point_schema}, rank int, radius double, proposal binary"
    )
    pool = None
    pending_chunks = chunks.withColumn("proposal", F.lit(None).cast("binary"))
    while True:
        candidates = pending_chunks.mapInArrow(
            _make_candidate_selector(stop), candidate_schema
        )
        top_candidates = top_rows(
            candidates, [F.desc("score"), "id"], NOMINEES_PER_STEP, ["group", "step"]
        )
        top_candidates = top_candidates.select(
            "group", "id", "coords", "luck", F.lit(None).cast("int").alias("rank")
        )
        merged = (
            top_candidates
            if pool is None
            else pool.select(*top_candidates.columns).unionByName(top_candidates)
        )
        pool, num_pending = materialize_and_count(
            merged.groupBy("group").applyInArrow(
                _make_proposal_updater(stop), pool_schema
            ),
            "proposal",
        )
        if not num_pending:
            return pool.filter(F.col("rank").isNotNull()).drop("luck", "proposal")
        proposals = pool.filter(F.col("proposal").isNotNull()).select(
            "group", "proposal"
        )
        pending_chunks = chunks.join(
            hint_join_strategy(proposals, num_pending, BROADCAST_PROPOSALS), "group"
        )


def _traverse_matrix(
    matrix: np.ndarray, start_scores: np.ndarray, stop: _StopCondition
) -> tuple[list[int], list[float]]:
    """Return the row indices of the centers and the radius after each. Ties are broken by lowest index."""
    min_distances = np.full(len(matrix), np.inf)
    center_indices = [int(start_scores.argmax())]
    radii = []
    while True:
        np.minimum(
            min_distances,
            distances(matrix, matrix[center_indices[-1]]),
            out=min_distances,
        )
        farthest = int(min_distances.argmax())
        radii.append(min_distances[farthest])
        if stop.reached(radii):
            return center_indices, radii
        center_indices.append(farthest)


def _add_rank_and_radius(centers: pa.Table, radii: list[float]) -> pa.Table:
    ranks = pa.array(range(1, len(radii) + 1), pa.int32())
    return centers.append_column("rank", ranks).append_column("radius", pa.array(radii))


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch, sorted by id, into a single row to avoid per-row conversion in later passes."""
    for batch in batches:
        rows = pack(batch.select(["group", "id", "coords", "luck"]).sort_by("id"))
        yield pa.record_batch({"group": batch["group"].take([0]), "rows": [rows]})


def _make_candidate_selector(
    stop: _StopCondition,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a function that selects each chunk's top candidates per step, or its local centers if there is no proposal yet."""

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, proposal in zip(
                batch["rows"], batch["proposal"].to_pylist(), strict=True
            ):
                chunk = unpack(rows)
                matrix = to_matrix(chunk["coords"])
                start_scores = chunk["luck"].to_numpy()
                if proposal is None:
                    indices, radii = _traverse_matrix(matrix, start_scores, stop)
                    steps = range(len(indices))
                    scores = [start_scores.max(), *radii[:-1]]
                else:
                    indices, steps, scores = _find_farthest_candidates(
                        matrix, np.frombuffer(proposal).reshape(-1, matrix.shape[1])
                    )
                candidates = chunk.take(indices).append_column(
                    "step", pa.array(steps, pa.int32())
                )
                yield candidates.append_column("score", pa.array(scores, pa.float64()))

    return select_candidates


def _find_farthest_candidates(
    matrix: np.ndarray, proposal: np.ndarray
) -> tuple[list[int], list[int], list[float]]:
    """Return the indices, steps and distances of the farthest row in each chunk segment after each proposed center."""
    segment_size = math.ceil(len(matrix) / CANDIDATES_PER_CHUNK)
    segment_starts = np.arange(0, len(matrix), segment_size)
    padded = np.full(len(segment_starts) * segment_size, -1.0)
    min_distances = padded[: len(matrix)]
    min_distances[:] = np.inf
    indices, steps, scores = [], [], []
    for step, center in enumerate(proposal, 1):
        np.minimum(min_distances, distances(matrix, center), out=min_distances)
        farthest = segment_starts + padded.reshape(-1, segment_size).argmax(axis=1)
        indices += farthest.tolist()
        scores += min_distances[farthest].tolist()
        steps += [step] * len(farthest)
    return indices, steps, scores


def _make_proposal_updater(stop: _StopCondition) -> Callable[[pa.Table], pa.Table]:
    """Build a function that traverses a group's pool and, if the centers changed, stores the new proposal in the first row."""

    def update_proposal(pool: pa.Table) -> pa.Table:
        previous_ids = (
            pool.filter(pool["rank"].is_valid()).sort_by("rank")["id"].to_numpy()
        )
        ids, unique_indices = np.unique(pool["id"].to_numpy(), return_index=True)
        pool = pool.take(unique_indices).drop_columns("rank")
        matrix = to_matrix(pool["coords"])
        center_indices, radii = _traverse_matrix(matrix, pool["luck"].to_numpy(), stop)
        proposal = (
            None
            if np.array_equal(previous_ids, ids[center_indices])
            else matrix[center_indices].tobytes()
        )
        proposals = pa.array(
            [proposal] + [None] * (len(center_indices) - 1), pa.binary()
        )
        centers = _add_rank_and_radius(pool.take(center_indices), radii).append_column(
            "proposal", proposals
        )
        unselected = pool.take(np.setdiff1d(np.arange(pool.num_rows), center_indices))
        return pa.concat_tables([centers, unselected], promote_options="default")

    return update_proposal
