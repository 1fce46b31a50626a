"""Shared SQL fragments for the DuckDB queries, written for readability rather than performance."""

DISTANCE_THRESHOLD = "5.005::DOUBLE"
# isfinite is required: Parquet statistics exclude NaN, and DuckDB skips range checks the statistics appear to satisfy.
VALID_POINT_FILTER = (
    "isfinite(x) AND isfinite(y) AND x BETWEEN -1e9 AND 1e9 AND y BETWEEN -1e9 AND 1e9"
)
DISTANCE_EXPR = "sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))"
LABEL_EXPR = (
    "CASE WHEN n7 <= 10 THEN 'outlier' WHEN n3 <= 10 THEN 'uncertain' ELSE 'inlier' END"
)
WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"

POINTS = f"(SELECT DISTINCT point_id AS id, set_id, x, y, observed_at, received_at FROM plane_points WHERE {VALID_POINT_FILTER})"
PROBES = f"(SELECT DISTINCT probe_id AS id, x, y, is_anomaly FROM probe_points WHERE {VALID_POINT_FILTER})"
VECTORS = """(
    SELECT vector_id AS id, coords FROM vector_points
    WHERE len(coords) = 8 AND len([value FOR value IN coords IF value BETWEEN -1e9 AND 1e9]) = 8)"""
CORRECTED_POINTS = f"""(
    SELECT point_id AS id, x, y FROM (
        SELECT point_id, x, y, is_deleted FROM point_changes
        QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY changed_at DESC, change_id DESC) = 1
        UNION
        SELECT point_id, x, y, false FROM plane_points ANTI JOIN point_changes USING (point_id))
    WHERE NOT is_deleted AND {VALID_POINT_FILTER})"""


def within_distance_sql(distance: str = DISTANCE_THRESHOLD) -> str:
    """Build the neighbour join condition for ``a`` and ``b``. The x bounds only enable a DuckDB range join."""
    return f"b.x BETWEEN a.x - 2 * {distance} AND a.x + 2 * {distance} AND {DISTANCE_EXPR} <= {distance}"


def neighbor_counts_sql(
    points: str, distance: str = DISTANCE_THRESHOLD, by: tuple[str, ...] = ()
) -> str:
    """Build a subquery that adds a ``neighbors`` count to each row of ``points``."""
    group_condition = "".join(f" AND a.{key} = b.{key}" for key in by)
    return f"""(
    SELECT a.*, count(*) AS neighbors FROM {points} a JOIN {points} b ON {within_distance_sql(distance)}{group_condition} GROUP BY ALL)"""


def assign_cells_sql(points: str, distance: str = DISTANCE_THRESHOLD) -> str:
    """Build a subquery that adds grid cell indices ``i`` and ``j`` to each row of ``points``."""
    side = f"({distance} / sqrt(8))"
    return f"(SELECT *, floor(x / {side})::BIGINT AS i, floor(y / {side})::BIGINT AS j FROM {points})"


def cells(
    points: str, distance: str = DISTANCE_THRESHOLD, by: tuple[str, ...] = ()
) -> str:
    return f"(SELECT {', '.join((*by, 'i', 'j'))}, count(*) AS size FROM {assign_cells_sql(points, distance)} GROUP BY ALL)"


def cell_neighborhoods_sql(
    points: str,
    distance: str = DISTANCE_THRESHOLD,
    by: tuple[str, ...] = (),
    around: str | None = None,
) -> str:
    """Build a subquery of neighbourhood counts ``n3`` and ``n7`` for non-empty cells, or for the rows of ``around``."""
    cells_sql = cells(points, distance, by)
    group_condition = "".join(f" AND a.{key} = b.{key}" for key in by)
    return f"""(
    SELECT a.*,
           coalesce(sum(b.size) FILTER (abs(di) <= 1 AND abs(dj) <= 1), 0)::BIGINT AS n3,
           coalesce(sum(b.size), 0)::BIGINT AS n7
    FROM {around or cells_sql} a CROSS JOIN range(-3, 4) AS across(di) CROSS JOIN range(-3, 4) AS up(dj)
    LEFT JOIN {cells_sql} b ON b.i = a.i + di AND b.j = a.j + dj{group_condition}
    GROUP BY ALL)"""


def grid_totals_sql(max_neighbors: str = "10") -> str:
    return f"""
        coalesce(sum(size) FILTER (n7 <= {max_neighbors}), 0)::BIGINT AS sure_outliers,
        coalesce(sum(size) FILTER (n3 <= {max_neighbors} AND n7 > {max_neighbors}), 0)::BIGINT AS uncertain_points"""
