"""DuckDB reference queries for the deterministic results of ``queries.files``."""

from farfield.queries.shared_sql import (
    POINTS,
    WHITESPACE_PATTERN,
    VALID_POINT_FILTER,
    VECTORS,
    cell_neighborhoods_sql,
    neighbor_counts_sql,
    grid_totals_sql,
)

_NUMBER_PATTERN = rf"{WHITESPACE_PATTERN}[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity){WHITESPACE_PATTERN}"
_PARSED_LINES = f"""(
    SELECT line_id, file_name,
           TRY_CAST(regexp_replace(split_part(line, ',', 1), '{WHITESPACE_PATTERN}', '', 'g') AS DOUBLE) AS x,
           TRY_CAST(regexp_replace(split_part(line, ',', 2), '{WHITESPACE_PATTERN}', '', 'g') AS DOUBLE) AS y,
           CASE WHEN regexp_full_match(coalesce(line, ''), '{WHITESPACE_PATTERN}') THEN 'blank'
                WHEN len(string_split(line, ',')) <> 2 THEN 'field_count'
                WHEN NOT regexp_full_match(line, '{_NUMBER_PATTERN},{_NUMBER_PATTERN}', 'i') THEN 'not_a_number'
                WHEN {VALID_POINT_FILTER} THEN 'ok'
                ELSE 'out_of_range' END AS verdict
    FROM point_lines)"""

POINT_FILE_INGEST = (
    f"SELECT line_id, file_name, x, y FROM {_PARSED_LINES} WHERE verdict = 'ok'"
)

READ_POINTS = f"SELECT x, y FROM ({POINT_FILE_INGEST})"

POINT_FILE_AUDIT = f"""
SELECT file_name, verdict, count(*) AS line_count, min(line_id) AS first_line_id FROM {_PARSED_LINES} GROUP BY ALL"""

OUTLIER_DETECTION_JOB = f"""
WITH points AS MATERIALIZED ({POINT_FILE_INGEST}),
outliers AS MATERIALIZED (SELECT * FROM {neighbor_counts_sql("points")} WHERE neighbors <= 10),
grid AS MATERIALIZED {cell_neighborhoods_sql("points")},
totals AS (
    SELECT (SELECT count(*) FROM points) AS points,
           (SELECT count(*) FROM {_PARSED_LINES} WHERE verdict <> 'ok') AS rejected,
           (SELECT count(*) FROM outliers) AS exact_outliers, {grid_totals_sql()}
    FROM grid)
SELECT section, 0 AS rank, value FROM (UNPIVOT totals ON COLUMNS(*) INTO NAME section VALUE value)
UNION ALL BY NAME
SELECT 'outlier' AS section, (row_number() OVER (ORDER BY neighbors, x, y))::INTEGER AS rank, neighbors AS value, x, y
FROM outliers QUALIFY rank <= 20
UNION ALL BY NAME
SELECT 'cell' AS section, (row_number() OVER (ORDER BY size, i, j))::INTEGER AS rank, size AS value, i, j
FROM grid QUALIFY rank <= 20"""

VECTOR_FILE_ROUND_TRIP = f"SELECT id AS vector_id, coords FROM {VECTORS}"

OUTLIER_FREE_EXPORT = f"""
SELECT CASE WHEN neighbors <= 10 THEN 'outlier' WHEN neighbors > 10 THEN 'kept' ELSE 'unusable' END AS destination,
       delivered.received_at::DATE AS received_day, count(DISTINCT point_id) AS row_count,
       min(point_id) AS min_point_id, max(point_id) AS max_point_id
FROM plane_points delivered LEFT JOIN {neighbor_counts_sql(POINTS)} ON id = point_id GROUP BY ALL"""
