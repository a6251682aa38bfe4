-- Hot items counting each distinct event once.
WITH events AS (
  SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
), counts AS (
  SELECT item_id, (ts - ((ts % 300) + 300) % 300 + 300 * i) * 1000 AS window_end_ms, count(*) AS view_count
  FROM events, range(1, 13) r(i) GROUP BY 1, 2
)
SELECT window_end_ms,
       CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS INTEGER) AS rank,
       item_id, view_count
FROM counts QUALIFY rank <= 3
