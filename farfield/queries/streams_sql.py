"""DuckDB SQL equivalents of the deterministic final results of ``queries.streams``."""

from farfield.queries.frequent_sql import ELEMENTS
from farfield.queries.shared_sql import (
    CORRECTED_POINTS,
    LABEL_EXPR,
    POINTS,
    PROBES,
    WHITESPACE_PATTERN,
    cell_neighborhoods_sql,
    cells,
    neighbor_counts_sql,
    within_distance_sql,
    assign_cells_sql,
)


def _assign_windows_sql(rows: str, time_column: str, slide_hours: int) -> str:
    """Build SQL that assigns each row to its two sliding windows, dropping rows more than an hour late."""
    slide = f"INTERVAL {slide_hours} HOUR"
    return f"""(
    SELECT *, time_bucket({slide}, {time_column}) - back * {slide} AS window_start
    FROM {rows}, range(2) AS steps(back) WHERE received_at <= {time_column} + INTERVAL 1 HOUR)"""


ITEM_STREAM_INGEST = f"""
SELECT seq, TRY_CAST(regexp_extract(line, '^{WHITESPACE_PATTERN}([+-]?[0-9]+){WHITESPACE_PATTERN}$', 1) AS BIGINT) AS item
FROM item_lines WHERE item IS NOT NULL"""

STREAM_ITEM_COUNTS = (
    f"SELECT item, count(*) AS freq FROM ({ITEM_STREAM_INGEST}) GROUP BY item"
)

STREAM_BLOCK_FREQUENT_ITEMS = f"""
SELECT block_no, item, count(*) AS freq, (sum(freq) OVER (PARTITION BY block_no))::BIGINT AS block_elements
FROM (SELECT item, (row_number() OVER (ORDER BY seq) - 1) // 1000 + 1 AS block_no FROM ({ITEM_STREAM_INGEST}))
GROUP BY block_no, item QUALIFY freq >= 20"""

STREAM_FREQUENT_ALERTS = f"""
SELECT item, seq AS alert_seq, row_number() OVER (ORDER BY seq) AS elements_seen FROM ({ITEM_STREAM_INGEST})
QUALIFY row_number() OVER (PARTITION BY item ORDER BY seq) = ceil(count(*) OVER () * 0.005::DOUBLE)"""

STREAM_WINDOW_FREQUENT_ITEMS = f"""
SELECT window_start, item, count(*) AS freq, (sum(freq) OVER (PARTITION BY window_start))::BIGINT AS window_elements
FROM {_assign_windows_sql(ELEMENTS, "sent_at", 3)} GROUP BY window_start, item QUALIFY freq >= window_elements * 0.02::DOUBLE"""

STREAM_WINDOW_OUTLIERS = f"""
WITH members AS MATERIALIZED {_assign_windows_sql(POINTS, "observed_at", 12)}
SELECT window_start, id AS point_id, neighbors FROM {neighbor_counts_sql("members", by=("window_start",))} WHERE neighbors <= 10"""

STREAM_GRID_OUTLIER_CELLS = f"SELECT *, {LABEL_EXPR} AS label FROM {cell_neighborhoods_sql(POINTS)} WHERE n3 <= 10"

STREAM_PROBE_CLASSES = f"""
SELECT *, {LABEL_EXPR} AS label
FROM (SELECT id AS probe_id, n3 + 1 AS n3, n7 + 1 AS n7 FROM {cell_neighborhoods_sql(POINTS, around=assign_cells_sql(PROBES))})"""

CELL_TABLE_MERGE = f"SELECT * FROM {cells(CORRECTED_POINTS)}"

STREAM_OUTLIER_ALERTS = f"""
SELECT a.id AS point_id, count(*) FILTER (b.id <= a.id) AS neighbors_on_arrival, min(b.id, 11)[11] AS cleared_by
FROM {POINTS} a JOIN {POINTS} b ON {within_distance_sql()} GROUP BY a.id HAVING neighbors_on_arrival <= 10"""
