-- Top 3 items per category and window.
WITH counts AS (
  SELECT category_id, item_id, (ts - ((ts % 300) + 300) % 300 + 300 * i) * 1000 AS window_end_ms, count(*) AS view_count
  FROM user_behavior, range(1, 13) r(i)
  WHERE behavior = 'pv' AND category_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT category_id, window_end_ms,
       CAST(row_number() OVER (PARTITION BY category_id, window_end_ms ORDER BY view_count DESC, item_id) AS INTEGER) AS rank,
       item_id, view_count
FROM counts QUALIFY rank <= 3
