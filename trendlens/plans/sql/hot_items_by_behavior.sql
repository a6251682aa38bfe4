-- Top 3 items per behaviour code and window.
WITH counts AS (
  SELECT behavior, item_id, (ts - ((ts % 300) + 300) % 300 + 300 * i) * 1000 AS window_end_ms, count(*) AS event_count
  FROM user_behavior, range(1, 13) r(i)
  WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND item_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT behavior, window_end_ms,
       CAST(row_number() OVER (PARTITION BY behavior, window_end_ms ORDER BY event_count DESC, item_id) AS INTEGER) AS rank,
       item_id, event_count
FROM counts QUALIFY rank <= 3
