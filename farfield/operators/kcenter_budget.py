"""Planar k-center clustering that may leave a given number of outliers uncovered.

Farthest-first traversal wastes centers on outliers, so this module places them in the densest regions
(following Charikar et al. 2001). For each candidate radius, points are counted on a grid, and each cell
is weighted by the count in a disc large enough to contain any cluster of that radius around it. The
highest-weight discs are selected, far enough apart that no two intersect the same optimal cluster. Each
center then either covers such a cluster or compensates for a missed one with at least as many other points.

Successively halved candidate radii are evaluated in parallel batches until the radius stops improving.
At that scale, the clusters occupy O(``k``) cells and each outlier at most one, and none are collected to
the driver. The result is within 16 times the optimal radius. A finer search and a few recentering
iterations follow, which usually bring it close to the optimum.
"""

from collections.abc import Callable, Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farfield.functions.geometry import is_planar, length
from farfield.operators import grid
from farfield.operators.assignment import with_nearest_center, summarize_layouts
from farfield.operators.neighbors import positions
from farfield.operators.traversal import farthest_first
from farfield.parameters import check_count
from farfield.plans.ordering import top_rows
from farfield.plans.staging import (
    broadcast_if_small,
    repartition_by_row_count,
    materialize,
    materialize_and_count,
    hint_join_strategy,
)

GUESS_BATCH_SIZE = 10
# Below this radius, cell indices would overflow at the largest supported coordinates.
MIN_RADIUS_GUESS = 1e-9
CELLS_PER_GUESS = 3
DISC_RADIUS_CELLS = 4.5
# This separation between centers guarantees a radius of at most COVER_RADIUS_FACTOR times the guess.
MIN_SEPARATION_CELLS = 17
COVER_RADIUS_FACTOR = 7.5
# Each center excludes fewer cells than this, so only the top k * CELLS_PER_PICK by weight can be selected.
CELLS_PER_PICK = 1_000
BINS_PER_DOUBLING = 64
SWEEPS = 3
REFINEMENTS = 3
DIRECTIONS = 16


class _Cover(NamedTuple):
    """A solution: ranked ``centers``, the ``farthest`` non-center points, and the ``radius`` excluding outliers."""

    centers: DataFrame
    farthest: DataFrame
    radius: float


def kcenter_with_outlier_budget(points: DataFrame, k: int, budget: int) -> DataFrame:
    """Select ``k`` centers and exclude up to ``budget`` outliers to approximately minimize the covering radius.

    Returns one row per center and per excluded point, with its ``role`` (``center`` or ``uncovered``),
    ``rank`` within the role, ``id, x, y`` and ``distance`` to the nearest center.
    Every row also includes the exact ``radius`` over the remaining points.
    """
    check_count("k", k, 1)
    check_count("budget", budget)
    if not is_planar(points):
        raise ValueError("an outlier budget is supported for planar points only")
    points = materialize(
        repartition_by_row_count(points.select("id", "x", "y"), points.count(), "id")
    )
    best = _evaluate_centers(points, farthest_first(points, k), k, budget)

    def choose_better_cover(cover: _Cover, centers: DataFrame) -> _Cover:
        return min(
            cover,
            _evaluate_centers(points, centers, k, budget),
            key=attrgetter("radius"),
        )

    min_guess = best.radius
    while (
        best.radius
        and min_guess > MIN_RADIUS_GUESS
        and best.radius <= (COVER_RADIUS_FACTOR + 1) * min_guess
    ):
        min_guess = max(best.radius / 2 ** (GUESS_BATCH_SIZE - 1), MIN_RADIUS_GUESS)
        best = choose_better_cover(
            best,
            _select_weighted_centers(
                points, k, budget, min_guess, 2.0 ** np.arange(GUESS_BATCH_SIZE)
            ),
        )
    if (base_radius := best.radius / 24) > MIN_RADIUS_GUESS:
        # Try disc radii from 50% to 100% of the best radius so far.
        best = choose_better_cover(
            best,
            _select_weighted_centers(
                points, k, budget, base_radius, np.geomspace(8, 16, GUESS_BATCH_SIZE)
            ),
        )
    for _ in range(REFINEMENTS if best.radius else 0):
        previous = best
        best = choose_better_cover(best, _recenter(points, best, k))
        if best.radius > 0.99 * previous.radius:
            break

    center_rows = best.centers.selectExpr(
        "'center' AS role", "rank", "id", "x", "y", "0D AS distance"
    )
    uncovered_rows = best.farthest.filter(F.col("rank") <= budget).selectExpr(
        "'uncovered'", *center_rows.columns[1:]
    )
    return center_rows.union(uncovered_rows).withColumn("radius", F.lit(best.radius))


def _evaluate_centers(
    points: DataFrame, centers: DataFrame, k: int, budget: int
) -> _Cover:
    """Evaluate centers against all points, first padding them to ``k`` with the farthest positions if needed."""
    sort_order = [F.desc("distance"), "id"]
    centers, num_centers = materialize_and_count(centers.select("rank", "id", "x", "y"))
    if num_centers < k:
        extra_centers = top_rows(
            with_nearest_center(positions(points), centers).filter("distance > 0"),
            sort_order,
            k - num_centers,
        )
        centers = materialize(
            centers.union(
                extra_centers.select(F.col("rank") + num_centers, "id", "x", "y")
            )
        )
    non_centers = with_nearest_center(points, centers).join(
        hint_join_strategy(centers.select("id"), k), "id", "left_anti"
    )
    farthest = materialize(top_rows(non_centers, sort_order, budget + 1))
    farthest_covered = farthest.filter(F.col("rank") > budget).first()
    return _Cover(
        centers, farthest, farthest_covered.distance if farthest_covered else 0.0
    )


def _select_weighted_centers(
    points: DataFrame, k: int, budget: int, base_radius: float, multipliers: np.ndarray
) -> DataFrame:
    """Return the best center set across the candidate radii ``base_radius * multipliers``.

    Center sets are scored on a weighted grid coreset built for ``base_radius``.
    """

    def aggregate_cells(binned_points: DataFrame, *by: str) -> tuple[DataFrame, int]:
        representative_aggs = (
            F.min_by(name, "id").alias(name) for name in ("id", "x", "y")
        )
        return materialize_and_count(
            binned_points.groupBy(*by, "i", "j").agg(
                F.sum("size").alias("size"), *representative_aggs
            )
        )

    coreset, num_cells = aggregate_cells(
        grid.with_grid_cell(
            points.withColumn("size", F.lit(1)), base_radius / CELLS_PER_GUESS
        )
    )
    replicated = coreset.withColumn(
        "guess", F.explode(F.lit(base_radius * multipliers))
    )
    replicated = grid.with_grid_cell(replicated, F.col("guess") / CELLS_PER_GUESS)
    cells, num_cells = aggregate_cells(
        repartition_by_row_count(
            replicated, num_cells * len(multipliers), "guess", "i", "j"
        ),
        "guess",
    )
    discs = grid.sum_around(
        cells.drop("id", "x", "y"),
        {"weight": grid.disc_kernel(DISC_RADIUS_CELLS)},
        ["guess"],
        num_cells,
    )
    top_discs = top_rows(
        discs.drop("size"),
        [F.desc("weight"), "i", "j"],
        k * CELLS_PER_PICK,
        ["guess"],
        num_cells,
    )
    top_discs = broadcast_if_small(top_discs)
    schema = "guess double, id bigint, x double, y double, rank int, picking int"
    candidates = materialize(
        top_discs.join(cells, ["guess", "i", "j"])
        .groupBy("guess")
        .applyInArrow(_make_layout_builder(k), schema)
    )

    def build_histogram(
        batch: pa.RecordBatch, distances: np.ndarray
    ) -> Mapping[str, np.ndarray]:
        bins, bin_indices = np.unique(
            np.ceil(BINS_PER_DOUBLING * np.log2(distances + base_radius)),
            return_inverse=True,
        )
        return {"bin": bins, "weight": np.bincount(bin_indices, batch["size"])}

    layouts, bins = summarize_layouts(
        coreset,
        candidates,
        ["guess", "picking"],
        build_histogram,
        "bin double, weight double",
    )
    bins = bins.groupBy("layout", "bin").agg(F.sum("weight").alias("weight"))
    cumulative_weights = bins.withColumn(
        "beyond",
        F.sum("weight").over(Window.partitionBy("layout").orderBy(F.desc("bin"))),
    )
    radius_bins = cumulative_weights.groupBy("layout").agg(
        F.max(F.when(F.col("beyond") > budget, F.col("bin"))).alias("reach")
    )
    best_layout = (
        layouts.join(radius_bins, "layout").orderBy("reach", "guess", "picking").first()
    )
    return candidates.filter(
        (F.col("guess") == best_layout.guess)
        & (F.col("picking") == best_layout.picking)
    )


def _make_layout_builder(k: int) -> Callable[[pa.Table], pa.Table]:
    """Return an ``applyInArrow`` function that emits up to ``k`` ranked centers per candidate set (``picking``)."""

    def build_layouts(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("size", "descending"), ("id", "ascending")])
        layouts = []
        for layout_index, indices in enumerate(_candidate_center_sets(cells, k)):
            centers = cells.select(["guess", "id", "x", "y"]).take(
                list(dict.fromkeys(indices))
            )
            ranks = np.arange(1, len(centers) + 1, dtype=np.int32)
            centers = centers.append_column("rank", [ranks])
            layouts.append(
                centers.append_column("picking", [np.full_like(ranks, layout_index)])
            )
        return pa.concat_tables(layouts)

    return build_layouts


def _candidate_center_sets(cells: pa.Table, k: int) -> Iterator[list[int]]:
    """Yield candidate center sets as row indices into ``cells``.

    The first uses the highest-weight well-separated discs. The rest usually perform better: greedy
    maximum coverage, followed by local search passes that reposition each disc in turn.
    """
    coverage, indices = _DiscCoverage(cells), []
    weights = coverage.gains.copy()
    while len(indices) < k and weights.any():
        indices.append(weights.argmax())
        weights[coverage.cells_from(indices[-1]) <= MIN_SEPARATION_CELLS] = 0
    yield indices

    indices = [coverage.place() for _ in range(min(k, len(cells)))]
    yield indices
    for _ in range(SWEEPS):
        if not coverage.gains.any():
            return
        indices = [coverage.place(instead_of=index) for index in indices]
        yield indices


class _DiscCoverage:
    """Tracks disc coverage of cells. ``gains`` holds the number of uncovered points a new disc at each cell would cover."""

    def __init__(self, cells: pa.Table):
        self._i, self._j, self._sizes = (
            cells[name].to_numpy() for name in ("i", "j", "size")
        )
        self._covers = np.zeros(len(cells), np.int64)
        self.gains = cells["weight"].to_numpy().copy()

    def cells_from(
        self, index: int | np.ndarray, targets: slice | np.ndarray = slice(None)
    ) -> np.ndarray:
        return np.hypot(
            self._i[targets] - self._i[index], self._j[targets] - self._j[index]
        )

    def place(self, instead_of: int | None = None) -> int:
        if instead_of is not None:
            self._add(instead_of, -1)
        self._add(index := self.gains.argmax(), 1)
        return index

    def _add(self, index: int, delta: int) -> None:
        distances = self.cells_from(index)
        inside = np.flatnonzero(distances <= DISC_RADIUS_CELLS)
        affected = np.flatnonzero(distances <= 2 * DISC_RADIUS_CELLS)
        changed = inside[self._covers[inside] == max(-delta, 0)]
        self._covers[inside] += delta
        in_disc = self.cells_from(affected[:, None], changed) <= DISC_RADIUS_CELLS
        self.gains[affected] -= delta * (in_disc @ self._sizes[changed])


def _recenter(points: DataFrame, cover: _Cover, k: int) -> DataFrame:
    """Move each center to the covered member that minimizes the maximum distance to the cluster's extreme points."""
    members = materialize(
        with_nearest_center(points, cover.centers, key="rank").filter(
            F.col("distance") <= cover.radius
        )
    )
    x = F.col("x")
    y = F.col("y")
    angles = np.linspace(0, 2 * np.pi, DIRECTIONS, endpoint=False)
    extreme_points = (
        F.max(F.struct((x * np.cos(angle) + y * np.sin(angle)).alias("along"), x, y))
        for angle in angles
    )
    boundaries = members.groupBy("center").agg(F.array(*extreme_points).alias("rim"))
    max_distance = F.array_max(
        F.transform("rim", lambda vertex: length(x - vertex["x"], y - vertex["y"]))
    )
    # The aggregate sorts its input, so first drop the rim array, which is much larger than a point.
    scored = members.join(hint_join_strategy(boundaries, k), "center").select(
        "center", max_distance.alias("reach"), "id", x, y
    )
    by_cluster = scored.groupBy(F.col("center").cast("int").alias("rank"))
    return by_cluster.agg(F.min(F.struct("reach", "id", x, y)).alias("middle")).select(
        "rank", "middle.*"
    )
