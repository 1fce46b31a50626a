"""DuckDB SQL equivalents of the queries in ``queries.outliers``."""

from farfield.queries.shared_sql import (
    CORRECTED_POINTS,
    DISTANCE_EXPR,
    POINTS,
    PROBES,
    VALID_POINT_FILTER,
    VECTORS,
    cell_neighborhoods_sql,
    neighbor_counts_sql,
    grid_totals_sql,
    within_distance_sql,
)

_DISTANCES = "(SELECT unnest([2.505, 5.005, 10.005, 20.005])::DOUBLE AS d)"
_POSITIONS = (
    f"(SELECT min(id) AS id, x, y, count(*) AS weight FROM {POINTS} GROUP BY x, y)"
)
_STATUS = (
    "SELECT id, CASE WHEN neighbors <= 10 THEN 'outlier' ELSE 'inlier' END AS status"
)
_ISOLATIONS = f"""(
    SELECT a.id, a.x, a.y, min({DISTANCE_EXPR}, 11)[11] AS isolation FROM {POINTS} a, {POINTS} b GROUP BY a.id, a.x, a.y)"""

# Connected components: label each row of ``nodes`` with the minimum id reachable via edges within the threshold.
_REACHABILITY_CTES = f"""
links AS MATERIALIZED (SELECT a.id AS source, b.id AS target FROM nodes a JOIN nodes b ON {within_distance_sql()}),
reach(id, root) USING KEY (id) AS (
    SELECT id, id FROM nodes
    UNION ALL
    SELECT target, min(reach.root)
    FROM reach JOIN links ON source = reach.id JOIN recurring.reach known ON known.id = target
    WHERE reach.root < known.root GROUP BY target)"""

POINT_COUNT = f"SELECT count(*) AS points FROM {POINTS}"

POINT_SET_PROFILE = f"""
SELECT set_id, count(*) AS delivered_rows,
       count(DISTINCT point_id) FILTER (usable) AS points,
       count(DISTINCT point_id) FILTER (NOT usable) AS unusable_points,
       count(DISTINCT (x + 0.0, y + 0.0)) FILTER (usable) AS positions,
       min(x) FILTER (usable) AS min_x, max(x) FILTER (usable) AS max_x,
       min(y) FILTER (usable) AS min_y, max(y) FILTER (usable) AS max_y
FROM (SELECT *, coalesce({VALID_POINT_FILTER}, false) AS usable FROM plane_points) GROUP BY set_id"""

NEIGHBOR_COUNTS = f"SELECT id AS point_id, neighbors FROM {neighbor_counts_sql(POINTS)}"

EXACT_OUTLIERS = f"SELECT id AS point_id, x, y, neighbors FROM {neighbor_counts_sql(POINTS)} WHERE neighbors <= 10"

TOP_OUTLIERS = f"""
SELECT (row_number() OVER (ORDER BY neighbors, point_id))::INTEGER AS rank, *, count(*) OVER () AS outliers
FROM ({EXACT_OUTLIERS}) QUALIFY rank <= 20"""

TOP_OUTLIERS_PER_SET = f"""
SELECT set_id, (row_number() OVER (PARTITION BY set_id ORDER BY neighbors, id))::INTEGER AS rank,
       id AS point_id, x, y, neighbors, count(*) OVER (PARTITION BY set_id) AS set_outliers
FROM {neighbor_counts_sql(POINTS, by=("set_id",))} WHERE neighbors <= 10 QUALIFY rank <= 20"""

CLOSE_POSITION_PAIRS = f"""
SELECT a.id AS position_a, b.id AS position_b, {DISTANCE_EXPR} AS distance, a.weight * b.weight AS point_pairs
FROM {_POSITIONS} a JOIN {_POSITIONS} b ON {within_distance_sql("1.005::DOUBLE")} WHERE a.id - b.id::HUGEINT < 0"""

VECTOR_NEIGHBOR_COUNTS = f"""
SELECT a.id AS vector_id, count(*) AS neighbors
FROM {VECTORS} a JOIN {VECTORS} b ON b.coords[1] BETWEEN a.coords[1] - 6 AND a.coords[1] + 6
WHERE list_distance(a.coords, b.coords) <= 5.005::DOUBLE GROUP BY a.id"""

VECTOR_EXACT_OUTLIERS = f"{VECTOR_NEIGHBOR_COUNTS} HAVING neighbors <= 10"

EMBEDDING_TOP_OUTLIERS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS coords FROM embeddings
    WHERE len(embedding) = 64 AND len([value FOR value IN embedding IF isfinite(value)]) = 64),
outliers AS (
    SELECT a.vec_id, count(*) AS neighbors FROM vectors a, vectors b
    WHERE list_distance(a.coords, b.coords) <= 1.18::DOUBLE GROUP BY a.vec_id HAVING neighbors <= 10)
SELECT (row_number() OVER (ORDER BY neighbors, vec_id))::INTEGER AS rank, *, count(*) OVER () AS outliers
FROM outliers QUALIFY rank <= 100"""

PROBE_OUTLIER_SCORES = f"""
WITH pairs AS (SELECT a.id, b.id AS near FROM {PROBES} a JOIN {POINTS} b ON {within_distance_sql()})
SELECT id AS probe_id, 1 + count(near) AS neighbors, neighbors <= 10 AS is_outlier
FROM {PROBES} LEFT JOIN pairs USING (id) GROUP BY id"""

OUTLIER_PARAMETER_SWEEP = f"""
WITH copies AS MATERIALIZED (SELECT id, x, y, d FROM {POINTS}, {_DISTANCES}),
limits AS (SELECT unnest([3, 10, 25]) AS m),
exact AS (
    SELECT d, m, count(*) FILTER (neighbors <= m) AS exact_outliers
    FROM (SELECT a.id, d, count(*) AS neighbors FROM copies a JOIN {POINTS} b ON {within_distance_sql("d")} GROUP BY ALL), limits
    GROUP BY d, m),
approximate AS (SELECT d, m, {grid_totals_sql("m")} FROM {cell_neighborhoods_sql("copies", "d", ("d",))}, limits GROUP BY d, m)
SELECT d, m, coalesce(exact_outliers, 0) AS exact_outliers, coalesce(sure_outliers, 0) AS sure_outliers,
       coalesce(uncertain_points, 0) AS uncertain_points
FROM {_DISTANCES} CROSS JOIN limits LEFT JOIN exact USING (d, m) LEFT JOIN approximate USING (d, m)"""

OUTLIER_THRESHOLD_TUNING = f"""
WITH trials AS MATERIALIZED (SELECT * FROM {PROBES}, {_DISTANCES} WHERE is_anomaly IS NOT NULL),
pairs AS (SELECT a.id, d, b.id AS near FROM trials a JOIN {POINTS} b ON {within_distance_sql("d")}),
judged AS (
    SELECT id, d, is_anomaly, id % 5 = 0 AS held_out, 1 + count(near) AS neighbors
    FROM trials LEFT JOIN pairs USING (id, d) GROUP BY ALL),
marks AS (
    SELECT d, m, held_out, 2 * (neighbors <= m AND is_anomaly)::INTEGER AS hit,
           (neighbors <= m)::INTEGER + is_anomaly::INTEGER AS mention
    FROM {_DISTANCES} CROSS JOIN (SELECT unnest([1, 3, 10, 25]) AS m) LEFT JOIN judged USING (d))
SELECT d, m,
       coalesce(sum(hit) FILTER (NOT held_out) / nullif(sum(mention) FILTER (NOT held_out), 0), 0) AS train_f1,
       coalesce(sum(hit) FILTER (held_out) / nullif(sum(mention) FILTER (held_out), 0), 0) AS test_f1,
       row_number() OVER (ORDER BY train_f1 DESC, d, m) = 1 AS chosen
FROM marks GROUP BY d, m"""

OUTLIER_RUN_BATCH = f"""
WITH runs AS (
    SELECT *, coalesce(set_id IS NOT NULL AND isfinite(d) AND d BETWEEN 1e-6 AND 1e9
                       AND m >= 0 AND k >= 0 AND l >= 1, false) AS accepted
    FROM outlier_runs),
copies AS MATERIALIZED (SELECT run_id, d, m, id, x, y FROM runs JOIN {POINTS} USING (set_id) WHERE accepted),
exact AS (
    SELECT run_id, count(*) AS points, count(*) FILTER (neighbors <= m) AS exact_outliers
    FROM {neighbor_counts_sql("copies", "a.d", ("run_id",))} GROUP BY run_id),
approximate AS (SELECT run_id, {grid_totals_sql("m")} FROM {cell_neighborhoods_sql("copies", "d", ("run_id", "m"))} GROUP BY run_id)
SELECT run_id, accepted, coalesce(points, zero) AS points, coalesce(exact_outliers, zero) AS exact_outliers,
       coalesce(sure_outliers, zero) AS sure_outliers, coalesce(uncertain_points, zero) AS uncertain_points
FROM (SELECT *, CASE WHEN accepted THEN 0 END AS zero FROM runs)
LEFT JOIN exact USING (run_id) LEFT JOIN approximate USING (run_id)"""

MOST_ISOLATED_POINTS = f"""
SELECT (row_number() OVER (ORDER BY isolation DESC, id))::INTEGER AS rank, id AS point_id, x, y, isolation
FROM {_ISOLATIONS} WHERE isolation IS NOT NULL QUALIFY rank <= 100"""

LOCAL_OUTLIER_FACTORS = f"""
WITH spots AS MATERIALIZED {_POSITIONS},
lists AS MATERIALIZED (
    SELECT a.id, min({{'gap': {DISTANCE_EXPR}, 'near_id': b.id}}, 10) AS near, near[10].gap AS reach
    FROM spots a JOIN spots b ON a.id != b.id GROUP BY a.id HAVING count(*) >= 10),
links AS (SELECT id, unnest(near, recursive := true) FROM lists),
spreads AS (
    SELECT links.id, avg(greatest(gap, reach)) AS spread FROM links JOIN lists ON lists.id = near_id GROUP BY ALL),
factors AS (
    SELECT links.id, CASE WHEN min(other.spread) > 0 THEN avg(own.spread / other.spread) END AS factor
    FROM links JOIN spreads own USING (id) JOIN spreads other ON other.id = near_id GROUP BY links.id)
SELECT points.id AS point_id, reach, factor FROM {POINTS} points JOIN spots USING (x, y)
LEFT JOIN lists ON lists.id = spots.id LEFT JOIN factors ON factors.id = spots.id"""

LEAST_DISTANCE_FOR_OUTLIER_SHARE = f"""
WITH ranked AS (SELECT isolation, row_number() OVER (ORDER BY isolation DESC) AS place FROM {_ISOLATIONS})
SELECT target_percent, points, isolation AS d
FROM (SELECT unnest([3, 5, 10, 20]) AS target_percent) CROSS JOIN ({POINT_COUNT})
LEFT JOIN ranked ON place = target_percent * points // 100 + 1"""

OUTLIER_NEAREST_INLIER = f"""
WITH judged AS MATERIALIZED {neighbor_counts_sql(POINTS)},
nearest AS (
    SELECT a.id, min({{'gap': {DISTANCE_EXPR}, 'id': b.id}}) AS best
    FROM judged a, judged b WHERE a.neighbors <= 10 AND b.neighbors > 10 GROUP BY a.id)
SELECT id AS point_id, best.id AS inlier_id, best.gap AS distance
FROM judged LEFT JOIN nearest USING (id) WHERE neighbors <= 10"""

OUTLIER_STATUS_CHANGES = f"""
SELECT id AS point_id, coalesce(a.status, 'absent') AS status_before, coalesce(b.status, 'absent') AS status_after
FROM ({_STATUS} FROM {neighbor_counts_sql(POINTS)}) a FULL JOIN ({_STATUS} FROM {neighbor_counts_sql(CORRECTED_POINTS)}) b USING (id)
WHERE status_before <> status_after"""

DENSITY_CLUSTERS = f"""
WITH RECURSIVE judged AS MATERIALIZED {neighbor_counts_sql(POINTS)},
nodes AS MATERIALIZED (SELECT min(id) AS id, x, y FROM judged WHERE neighbors > 10 GROUP BY x, y),
{_REACHABILITY_CTES},
joined AS (
    SELECT a.id, min(root) AS cluster_id
    FROM judged a JOIN (FROM nodes JOIN reach USING (id)) b ON {within_distance_sql()} GROUP BY a.id)
SELECT id AS point_id,
       CASE WHEN neighbors > 10 THEN 'core' WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END AS kind,
       cluster_id
FROM judged LEFT JOIN joined USING (id)"""

OUTLIER_GROUPS = f"""
WITH RECURSIVE nodes AS MATERIALIZED (SELECT id, x, y FROM {neighbor_counts_sql(POINTS)} WHERE neighbors <= 10),
{_REACHABILITY_CTES}
SELECT root AS group_id, count(*) AS size, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM nodes JOIN reach USING (id) GROUP BY root"""
