-- Top 10 items per day-long window sliding by 6 hours.
WITH counts AS (
  SELECT item_id, (ts - ((ts % 21600) + 21600) % 21600 + 21600 * i) * 1000 AS window_end_ms, count(*) AS view_count
  FROM user_behavior, range(1, 5) r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1, 2
)
SELECT window_end_ms,
       CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS INTEGER) AS rank,
       item_id, view_count
FROM counts QUALIFY rank <= 10
