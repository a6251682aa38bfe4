-- Top 3 items over the past 5 minutes, hour and day, every 5 minutes.
WITH views AS (
  SELECT item_id, ts - ((ts % 300) + 300) % 300 AS pane FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
), horizons(horizon, slides) AS (VALUES ('5m', 1), ('1h', 12), ('1d', 288)),
counts AS (
  SELECT horizon, item_id, (pane + 300 * i) * 1000 AS window_end_ms, count(*) AS view_count
  FROM views, horizons, range(1, 289) r(i) WHERE i <= slides
  GROUP BY 1, 2, 3
)
SELECT horizon, window_end_ms,
       CAST(row_number() OVER (PARTITION BY horizon, window_end_ms ORDER BY view_count DESC, item_id) AS INTEGER) AS rank,
       item_id, view_count
FROM counts QUALIFY rank <= 3
