"""Nearest-center assignment and distance metrics for any number of centers."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.functions.arrays import nearest, to_matrix
from farfield.functions.geometry import coordinates, is_planar
from farfield.operators.nearest import nearest_targets
from farfield.plans.joins import null_safe_join
from farfield.plans.ordering import fetch_in_chunks, add_exclusive_prefix_sums
from farfield.plans.staging import broadcast_if_small, fetch_if_small, materialize

SHIPPED_PLANAR_CENTERS = 8_192
SHIPPED_VECTOR_CENTERS = 65_536

# Aggregates a batch of points and their distances to one layout (group of centers) into a few rows,
# returned as a mapping from column name to values.
SummaryFunction = Callable[[pa.RecordBatch, np.ndarray], Mapping[str, ArrayLike]]


def _max_broadcast_centers(centers: DataFrame) -> int:
    """Return the maximum number of centers to broadcast at once."""
    return SHIPPED_PLANAR_CENTERS if is_planar(centers) else SHIPPED_VECTOR_CENTERS


def with_nearest_center(
    points: DataFrame, centers: DataFrame, key: str = "id"
) -> DataFrame:
    """Add ``center``, the ``key`` of the nearest center, and the ``distance`` to it.

    Ties are broken by lowest key. Both columns are null if there are no centers. A small set of centers
    is broadcast to avoid a shuffle. A large set uses a distributed nearest-neighbor join for 2D points,
    and is broadcast one block at a time for vectors.
    """
    keyed_centers = centers.select(
        F.col(key).cast("bigint").alias("center"), coordinates(centers).alias("coords")
    )
    if (
        local_centers := fetch_if_small(keyed_centers, _max_broadcast_centers(centers))
    ) is not None:
        assigned = points.withColumn(
            "_nearest", _nearest_center_column(local_centers, coordinates(points))
        )
    elif is_planar(centers):
        matches = nearest_targets(
            points, centers.withColumn("id", F.col(key).cast("bigint"))
        )
        return matches.withColumnsRenamed({"near_id": "center", "gap": "distance"})
    else:
        assigned = points.withColumn("_nearest", F.lit(None))
        for block in fetch_in_chunks(keyed_centers, ["center"], SHIPPED_VECTOR_CENTERS):
            best_match = F.least(
                "_nearest", _nearest_center_column(block, coordinates(points))
            )
            assigned = materialize(assigned.withColumn("_nearest", best_match))
    return assigned.select(*points.columns, "_nearest.center", "_nearest.distance")


def _nearest_center_column(centers: pa.Table, coords: Column) -> Column:
    schema = "struct<distance: double, center: bigint>"
    centers = centers.sort_by("center")
    if not centers.num_rows:
        return F.lit(None).cast(schema)
    keys = centers["center"].to_numpy()
    matrix = to_matrix(centers["coords"])

    @F.arrow_udf(schema)
    def assign(batch: pa.Array) -> pa.Array:
        indices, distances = nearest(to_matrix(batch), matrix)
        return pa.StructArray.from_arrays(
            [distances, keys[indices]], ["distance", "center"]
        )

    return assign(coords)


def kcenter_radius(
    points: DataFrame, centers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute coverage metrics over all points for each group of centers.

    Returns one row per group: ``centers``, the center count; ``radius`` and ``mean_distance``, the maximum
    and mean distance from a point to its nearest center; and ``farthest_id``, the lowest id at the
    radius. The last three are null if there are no points. Redelivered rows affect only the mean.
    """

    def summarize_coverage(
        batch: pa.RecordBatch, dists: np.ndarray
    ) -> Mapping[str, ArrayLike]:
        farthest_id = int(batch["id"].to_numpy()[dists == dists.max()].min())
        return {
            "radius": [dists.max()],
            "farthest_id": [farthest_id],
            "total": [dists.sum()],
            "points": [len(dists)],
        }

    schema = "radius double, farthest_id bigint, total double, points bigint"
    layouts, partials = summarize_layouts(
        points, centers, by, summarize_coverage, schema
    )
    coverage = partials.groupBy("layout").agg(
        F.max("radius").alias("radius"),
        (F.sum("total") / F.sum("points")).alias("mean_distance"),
        F.min_by("farthest_id", F.struct(-F.col("radius"), "farthest_id")).alias(
            "farthest_id"
        ),
    )
    return layouts.join(coverage, "layout", "left").select(
        *by, "centers", "radius", "mean_distance", "farthest_id"
    )


def summarize_layouts(
    points: DataFrame,
    centers: DataFrame,
    by: Sequence[str],
    summarize: SummaryFunction,
    schema: str,
) -> tuple[DataFrame, DataFrame]:
    """Summarize the nearest-center distances of all points for each layout (group of centers).

    Each pass handles as many layouts as the broadcast limit allows. Returns two DataFrames: the groups,
    with their ``layout`` id and ``centers`` count, and the rows produced by ``summarize``, which
    follow ``schema`` plus a ``layout`` column.
    """
    schema, limit, coords = (
        f"layout bigint, {schema}",
        _max_broadcast_centers(centers),
        coordinates(centers).alias("coords"),
    )

    def build_summary(
        layout: int, batch: pa.RecordBatch, distances: np.ndarray
    ) -> pa.RecordBatch:
        rows = pa.record_batch(dict(summarize(batch, distances)))
        return rows.add_column(0, "layout", pa.repeat(layout, rows.num_rows))

    def run_shared_pass(layout_centers: pa.Table) -> DataFrame:
        layout_ids = layout_centers["layout"].to_numpy()
        matrix = to_matrix(layout_centers["coords"])
        matrices = {
            layout: matrix[layout_ids == layout]
            for layout in np.unique(layout_ids).tolist()
        }

        def summarize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                point_coords = to_matrix(batch["coords"])
                yield from (
                    build_summary(
                        layout, batch, nearest(point_coords, center_coords)[1]
                    )
                    for layout, center_coords in matrices.items()
                )

        return (
            points.withColumn("coords", coordinates(points))
            .drop("x", "y")
            .mapInArrow(summarize_batches, schema)
        )

    def run_dedicated_pass(layout: int, layout_centers: DataFrame) -> DataFrame:
        def summarize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                build_summary(layout, batch, batch["distance"].to_numpy())
                for batch in batches
            )

        return with_nearest_center(points, layout_centers).mapInArrow(
            summarize_batches, schema
        )

    if (
        local_centers := fetch_if_small(centers.select(*by, coords), limit)
    ) is not None:
        layouts, layout_centers = _index_layouts_locally(local_centers, by)
        return points.sparkSession.createDataFrame(layouts), run_shared_pass(
            layout_centers
        )

    layouts = _assign_layout_passes(centers, by, limit)
    layout_centers = (
        materialize(null_safe_join(centers, broadcast_if_small(layouts), by))
        if by
        else centers
    )
    pass_results = []
    for pass_id in layouts.select("pass").distinct().toArrow()["pass"].to_pylist():
        pass_centers = (
            layout_centers.filter(F.col("pass") == pass_id) if by else layout_centers
        )
        summaries = (
            run_dedicated_pass(~pass_id, pass_centers)
            if pass_id < 0
            else run_shared_pass(pass_centers.select("layout", coords).toArrow())
        )
        pass_results.append(materialize(summaries))
    return layouts, reduce(DataFrame.union, pass_results)


def _index_layouts_locally(
    centers: pa.Table, by: Sequence[str]
) -> tuple[pa.Table, pa.Table]:
    rows = centers.append_column("row", [np.arange(len(centers))]).append_column(
        "all", pa.repeat(True, len(centers))
    )
    groups = rows.group_by([*by, "all"]).aggregate([("row", "list"), ("row", "count")])
    row_indices = groups["row_list"].combine_chunks()
    layouts = groups.select(by).append_column("centers", groups["row_count"])
    layout_centers = centers.take(row_indices.flatten()).append_column(
        "layout", row_indices.value_parent_indices()
    )
    return (
        layouts.append_column("layout", pa.array(np.arange(len(groups)))),
        layout_centers,
    )


def _assign_layout_passes(
    centers: DataFrame, by: Sequence[str], limit: int
) -> DataFrame:
    """Assign each layout an id and a ``pass``. Layouts that share a pass have at most ``limit`` centers in total.

    A layout larger than half the limit gets a dedicated pass, whose id is the bitwise complement of the layout id.
    """
    size = F.col("centers")
    half_limit = max(1, limit // 2)
    sizes = centers.groupBy(*by).agg(F.count("*").alias("centers"))
    layouts = add_exclusive_prefix_sums(
        sizes, ["centers", *by], layout=F.lit(1), before=size
    )
    pass_id = F.when(size > half_limit, F.bitwise_not("layout")).otherwise(
        F.floor(F.col("before") / half_limit)
    )
    return materialize(layouts.withColumn("pass", pass_id).drop("before"))
