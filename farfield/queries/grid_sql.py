"""DuckDB SQL equivalents of the queries in ``queries.grid``."""

from farfield.queries.shared_sql import (
    LABEL_EXPR,
    POINTS,
    VALID_POINT_FILTER,
    cell_neighborhoods_sql,
    cells,
    neighbor_counts_sql,
    grid_totals_sql,
    assign_cells_sql,
)

_SUMMARY = (
    f"coalesce(sum(size), 0)::BIGINT AS points, count(*) AS cells, {grid_totals_sql()}"
)

ASSIGN_CELLS = f"SELECT id AS point_id, x, y, i, j FROM {assign_cells_sql(POINTS)}"

CELL_COUNTS = f"SELECT * FROM {cells(POINTS)}"

CELL_NEIGHBORHOODS = f"SELECT * FROM {cell_neighborhoods_sql(POINTS)}"

SMALLEST_CELLS = f"""
SELECT (row_number() OVER (ORDER BY size, i, j))::INTEGER AS rank, * FROM {cells(POINTS)} QUALIFY rank <= 20"""

CLASSIFY_POINTS = f"""
SELECT id AS point_id, i, j, {LABEL_EXPR} AS label FROM {assign_cells_sql(POINTS)} JOIN {cell_neighborhoods_sql(POINTS)} USING (i, j)"""

APPROX_OUTLIER_SUMMARY = f"SELECT {_SUMMARY} FROM {cell_neighborhoods_sql(POINTS)}"

EVENT_OUTLIER_SUMMARY = f"""
WITH parsed AS (SELECT value AS x, CASE WHEN json_valid(props) THEN json_extract(props, '$.k') END AS k FROM events),
points AS MATERIALIZED (
    SELECT x, CASE WHEN json_type(k) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN k::DOUBLE END AS y
    FROM parsed WHERE {VALID_POINT_FILTER})
SELECT {_SUMMARY} FROM {cell_neighborhoods_sql("points")}"""

DAILY_SET_OUTLIER_SUMMARY = f"""
WITH dated AS (
    SELECT *, observed_at::DATE AS observed_day FROM {POINTS} WHERE set_id IS NOT NULL AND observed_at IS NOT NULL)
SELECT set_id, observed_day, sum(size)::BIGINT AS points, {grid_totals_sql()}
FROM {cell_neighborhoods_sql("dated", by=("set_id", "observed_day"))} GROUP BY set_id, observed_day"""

GRID_EXACT_AGREEMENT = f"""
WITH judged AS (SELECT label, i, j, neighbors FROM ({CLASSIFY_POINTS}) JOIN {neighbor_counts_sql(POINTS)} ON id = point_id)
SELECT label, count(DISTINCT (i, j)) FILTER (i IS NOT NULL) AS cells, count(i) AS points,
       count(*) FILTER (neighbors <= 10) AS exact_outliers
FROM (SELECT unnest(['outlier', 'uncertain', 'inlier']) AS label) LEFT JOIN judged USING (label) GROUP BY label"""

FREQUENT_CELLS = f"""
SELECT floor(x / 5000)::BIGINT AS i, floor(y / 5000)::BIGINT AS j, count(*) AS size,
       size / any_value(n) AS share, count(DISTINCT (x + 0.0, y + 0.0)) AS positions
FROM (SELECT *, count(*) OVER () AS n FROM {POINTS}) GROUP BY i, j HAVING size >= any_value(n) * 0.002::DOUBLE"""
