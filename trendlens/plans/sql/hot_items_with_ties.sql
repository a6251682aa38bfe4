-- Items ranked within the top 3 of a window, ties at the cut-off all kept.
WITH counts AS (
  SELECT item_id, (ts - ((ts % 300) + 300) % 300 + 300 * i) * 1000 AS window_end_ms, count(*) AS view_count
  FROM user_behavior, range(1, 13) r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1, 2
)
SELECT window_end_ms, item_id, CAST(rank() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC) AS INTEGER) AS rank, view_count
FROM counts QUALIFY rank <= 3
