"""DuckDB reference queries for ``queries.clustering``."""

from collections.abc import Sequence

from farfield.queries.shared_sql import (
    DISTANCE_EXPR,
    LABEL_EXPR,
    POINTS,
    VALID_POINT_FILTER,
    VECTORS,
    cell_neighborhoods_sql,
    neighbor_counts_sql,
    grid_totals_sql,
    assign_cells_sql,
)

_SITES = f"(SELECT * FROM center_sites WHERE {VALID_POINT_FILTER})"
_VECTOR_AXES = [f"c{axis}" for axis in range(1, 9)]


def _distance(axes: Sequence[str], left: str, right: str) -> str:
    return (
        "sqrt("
        + " + ".join(
            f"({left}{axis} - {right}{axis}) * ({left}{axis} - {right}{axis})"
            for axis in axes
        )
        + ")"
    )


def _farthest_first_sql(
    rows: str, partition_expr: str, continue_condition: str, axes: Sequence[str] = "xy"
) -> str:
    """Build a recursive query for the farthest-first traversal of each partition.

    Each iteration carries all rows with their distance to the nearest selected center.
    """
    coord_cols = ", ".join(axes)
    next_center_cols = ", ".join(
        f"first({name}) OVER farthest AS pick_{name}" for name in ("id", "gap", *axes)
    )
    return f"""(
    WITH RECURSIVE walk AS (
        SELECT {partition_expr} AS part, 0 AS rank, id, {coord_cols}, 'inf'::DOUBLE AS gap, 0::DOUBLE AS widest, false AS is_pick
        FROM {rows}
        UNION ALL
        SELECT part, rank + 1, id, {coord_cols}, least(gap, {_distance(axes, "", "pick_")}),
               CASE WHEN rank = 1 THEN pick_gap ELSE widest END, id = pick_id
        FROM (SELECT *, {next_center_cols} FROM walk WINDOW farthest AS (PARTITION BY part ORDER BY gap DESC, id))
        WHERE pick_gap > 0 AND {continue_condition})
    SELECT part, rank, id, {coord_cols}, max(gap) OVER (PARTITION BY part, rank) AS radius FROM walk QUALIFY is_pick)"""


def _centers_sql(rows: str, k: int, axes: Sequence[str] = "xy") -> str:
    return _farthest_first_sql(
        _farthest_first_sql(rows, "(id % 64 + 64) % 64", f"rank < {k}", axes),
        "0",
        f"rank < {k}",
        axes,
    )


def _radius_sql(rows: str) -> str:
    return f"(SELECT max(gap) FROM (SELECT min({DISTANCE_EXPR}) AS gap FROM {rows} a, centers b GROUP BY a.id))"


_AUTO_RADIUS_CTES = f"""
centers AS MATERIALIZED {_centers_sql(POINTS, 50)},
scaled AS MATERIALIZED (SELECT id, x, y, {_radius_sql(POINTS)} AS radius FROM {POINTS})"""

FARTHEST_FIRST_CENTERS = f"SELECT rank, id AS point_id, x, y, radius FROM {_farthest_first_sql(POINTS, '0', 'rank < 20')}"

CENTERS_FOR_TARGET_RADIUS = f"""
SELECT rank, id AS point_id, x, y, radius FROM {_farthest_first_sql(POINTS, "0", "pick_gap > widest / 10")}"""

KCENTER_PER_SET = f"""
SELECT part AS set_id, rank, id AS point_id, x, y, min(radius) OVER (PARTITION BY part) AS set_radius
FROM {_farthest_first_sql(POINTS, "set_id", "rank < 8")} WHERE part IS NOT NULL"""

KCENTER_CORESET = f"""
SELECT part::INTEGER AS bucket, rank, id AS point_id, x, y FROM {_farthest_first_sql(POINTS, "(id % 64 + 64) % 64", "rank < 20")}"""

KCENTER_CENTERS = f"""
WITH centers AS MATERIALIZED {_centers_sql(POINTS, 20)}
SELECT rank, id AS point_id, x, y, {_radius_sql(POINTS)} AS radius FROM centers"""

KCENTER_PARAMETER_SWEEP = f"""
WITH settings AS (SELECT * FROM (SELECT unnest([10, 25, 50]) AS k), (SELECT unnest([16, 64, 256]) AS l)),
copies AS (SELECT k, l, id, x, y FROM settings, {POINTS}),
coresets AS MATERIALIZED (
    SELECT part.k, part.l, id, x, y
    FROM {_farthest_first_sql("copies", "struct_pack(k, l, bucket := (id % l + l) % l)", "rank < part.k")}),
centers AS MATERIALIZED (SELECT part.k, part.l, x, y FROM {_farthest_first_sql("coresets", "struct_pack(k, l)", "rank < part.k")}),
gaps AS (SELECT k, l, min({DISTANCE_EXPR}) AS gap FROM {POINTS} a, centers b GROUP BY k, l, a.id)
SELECT k, l, coalesce(size, 0) AS coreset_size, radius FROM settings
LEFT JOIN (SELECT k, l, count(*) AS size FROM coresets GROUP BY k, l) USING (k, l)
LEFT JOIN (SELECT k, l, max(gap) AS radius FROM gaps GROUP BY k, l) USING (k, l)"""

NEAREST_CENTER = f"""
SELECT a.id AS point_id, min({{'gap': {DISTANCE_EXPR}, 'id': site_id}}).id AS site_id, min({DISTANCE_EXPR}) AS distance
FROM {POINTS} a LEFT JOIN {_SITES} b ON true GROUP BY a.id"""

KCENTER_RADIUS = f"""
WITH gaps AS (SELECT layout_id, a.id, min({DISTANCE_EXPR}) AS gap FROM {POINTS} a, {_SITES} b GROUP BY ALL)
SELECT layout_id, sites, max(gap) AS radius, avg(gap) AS mean_distance,
       first(id ORDER BY gap DESC, id) AS farthest_point_id
FROM (SELECT layout_id, count(*) AS sites FROM {_SITES} GROUP BY layout_id) LEFT JOIN gaps USING (layout_id)
GROUP BY layout_id, sites"""

AUTO_RADIUS_OUTLIERS = f"""
WITH {_AUTO_RADIUS_CTES}
SELECT any_value(radius) AS radius, coalesce(sum(size), 0)::BIGINT AS points, count(*) AS cells, {grid_totals_sql()}
FROM {cell_neighborhoods_sql("scaled", "radius", ("radius",))}"""

AUTO_RADIUS_OUTLIER_POINTS = f"""
WITH {_AUTO_RADIUS_CTES}
SELECT id AS point_id, {LABEL_EXPR} AS label, n3, n7, radius
FROM {assign_cells_sql("scaled", "radius")} JOIN {cell_neighborhoods_sql("scaled", "radius")} USING (i, j) WHERE n3 <= 10"""

CENTER_CLUSTER_PROFILE = f"""
WITH centers AS MATERIALIZED {_centers_sql(POINTS, 20)},
members AS (
    SELECT neighbors, min({{'gap': {DISTANCE_EXPR}, 'rank': b.rank, 'id': b.id}}) AS best
    FROM {neighbor_counts_sql(POINTS)} a, centers b GROUP BY a.id, neighbors)
SELECT best.rank AS rank, best.id AS center_id, count(*) AS points, max(best.gap) AS radius,
       avg(best.gap) AS mean_distance, count(*) FILTER (neighbors <= 10) AS outliers
FROM members GROUP BY ALL"""

KCENTER_AFTER_OUTLIER_REMOVAL = f"""
WITH judged AS MATERIALIZED {neighbor_counts_sql(POINTS)},
inliers AS (SELECT * FROM judged WHERE neighbors > 10),
centers AS MATERIALIZED {_centers_sql("inliers", 20)}
SELECT rank, id AS point_id, x, y, (SELECT count(*) FROM judged WHERE neighbors <= 10) AS removed,
       {_radius_sql("inliers")} AS radius
FROM centers"""

VECTOR_KCENTER_ASSIGNMENT = f"""
WITH vectors AS (SELECT id, {", ".join(f"coords[{name[1:]}] AS {name}" for name in _VECTOR_AXES)} FROM {VECTORS}),
centers AS MATERIALIZED {_centers_sql("vectors", 20, _VECTOR_AXES)},
nearest AS (
    SELECT a.id, min({{'gap': {_distance(_VECTOR_AXES, "a.", "b.")}, 'rank': b.rank, 'id': b.id}}) AS best
    FROM vectors a, centers b GROUP BY a.id)
SELECT id AS vector_id, best.id AS center_id, best.rank AS center_rank, best.gap AS distance FROM nearest"""
