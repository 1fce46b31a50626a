"""DuckDB SQL equivalents of the deterministic queries in ``queries.frequent``."""

ELEMENTS = "(SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL)"
_COUNTS = f"(SELECT item, count(*) AS freq, (sum(freq) OVER ())::BIGINT AS n FROM {ELEMENTS} GROUP BY item)"

FIRST_N_ELEMENTS = f"""
SELECT seq, row_number() OVER (ORDER BY seq) AS ordinal, item FROM {ELEMENTS}
QUALIFY ordinal <= count(*) OVER () * 4 // 5"""

ITEM_COUNTS = f"SELECT item, freq FROM {_COUNTS}"

FREQUENT_ITEMS = f"SELECT item, freq, freq / n AS share FROM {_COUNTS} WHERE freq >= n * 0.005::DOUBLE"

FREQUENT_ITEMS_PER_STREAM = f"""
SELECT stream_id, item, count(*) AS freq, (sum(freq) OVER (PARTITION BY stream_id))::BIGINT AS stream_elements,
       sum(freq) OVER (PARTITION BY item) >= sum(freq) OVER () * 0.02::DOUBLE AS frequent_overall
FROM {ELEMENTS} GROUP BY stream_id, item QUALIFY freq >= stream_elements * 0.02::DOUBLE"""

FREQUENT_ITEM_SEQUENCES = f"""
WITH RECURSIVE placed AS MATERIALIZED (
    SELECT seq, item, lead(seq) OVER (PARTITION BY stream_id ORDER BY seq) AS next_seq,
           greatest(2, count(*) OVER () * 0.0005::DOUBLE) AS needed
    FROM {ELEMENTS}),
grown(items, item_count, next_seq, freq, start_freq) AS (
    SELECT item::VARCHAR, 1, next_seq, count(*) OVER (PARTITION BY item), NULL::BIGINT FROM placed
    UNION ALL
    SELECT items || ',' || item, item_count + 1, placed.next_seq, count(*) OVER (PARTITION BY items, item), grown.freq
    FROM grown JOIN placed ON placed.seq = grown.next_seq WHERE grown.freq >= needed)
SELECT DISTINCT items, item_count, freq, freq / start_freq AS confidence
FROM grown WHERE item_count > 1 AND freq >= (SELECT max(needed) FROM placed)"""

SUPPORT_THRESHOLD_SWEEP = f"""
SELECT phi, (SELECT count(*) FROM {ELEMENTS}) AS n, count(freq) AS frequent_items,
       coalesce(sum(freq), 0)::BIGINT AS covered_elements
FROM (SELECT unnest([0.2, 0.07, 0.02, 0.005, 0.001, 0.0001])::DOUBLE AS phi)
LEFT JOIN {_COUNTS} counts ON freq >= counts.n * phi GROUP BY phi"""

FREQUENT_ITEM_CHURN = f"""
WITH daily AS (
    SELECT sent_at::DATE AS sent_day, item, count(*) AS freq,
           freq >= sum(freq) OVER (PARTITION BY sent_day) * 0.01::DOUBLE AS is_frequent
    FROM {ELEMENTS} WHERE sent_at IS NOT NULL GROUP BY sent_day, item),
earlier AS (SELECT * REPLACE (sent_day + 1 AS sent_day) FROM daily)
SELECT sent_day, item, CASE WHEN daily.is_frequent THEN 'entered' ELSE 'left' END AS movement,
       coalesce(daily.freq, 0) AS freq, coalesce(earlier.freq, 0) AS previous_freq
FROM daily FULL JOIN earlier USING (sent_day, item)
WHERE coalesce(daily.is_frequent, false) <> coalesce(earlier.is_frequent, false)
  AND sent_day IN (SELECT sent_day FROM daily INTERSECT SELECT sent_day FROM earlier)"""

FREQUENT_RUN_BATCH = f"""
WITH accepted AS (
    SELECT * FROM frequent_runs
    WHERE stream_id IS NOT NULL AND n >= 1 AND isfinite(phi + epsilon + delta)
      AND 0 < epsilon AND epsilon < phi AND phi <= 1 AND 0 < delta AND delta < 1),
numbered AS (SELECT *, row_number() OVER (PARTITION BY stream_id ORDER BY seq) AS ordinal FROM {ELEMENTS}),
counts AS (
    SELECT run_id, count(*) AS freq FROM accepted JOIN numbered USING (stream_id)
    WHERE ordinal <= n GROUP BY run_id, item),
outcomes AS (
    SELECT run_id, coalesce(sum(freq), 0)::BIGINT AS n_seen, count(freq) AS distinct_items,
           count(*) FILTER (freq >= n * phi) AS frequent_items, least(ceil(1 / phi), n_seen)::BIGINT AS reservoir_size,
           ln(1 / (delta * phi)) / epsilon / n AS sticky_rate
    FROM accepted LEFT JOIN counts USING (run_id) GROUP BY run_id, n, phi, epsilon, delta)
SELECT run_id, n_seen IS NOT NULL AS accepted, outcomes.* EXCLUDE (run_id)
FROM frequent_runs LEFT JOIN outcomes USING (run_id)"""
