-- Per sliding window: all views, views the landed-file stream counts, and the loss.
WITH stats AS (
  SELECT landed_at, max(ts) FILTER (WHERE ts <= epoch(landed_at)) AS max_ts FROM user_behavior GROUP BY landed_at
), wm AS (
  SELECT landed_at, max(max_ts) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM stats
), w AS (
  SELECT (u.ts - ((u.ts % 300) + 300) % 300 + 300 * i) * 1000 AS window_end_ms,
         u.ts <= epoch(u.landed_at) AND (wm.watermark IS NULL OR (u.ts - ((u.ts % 300) + 300) % 300 + 300 * i) > wm.watermark) AS counted
  FROM user_behavior u JOIN wm USING (landed_at), range(1, 13) r(i)
  WHERE u.behavior = 'pv'
)
SELECT window_end_ms, count(*) AS batch_views, count(*) FILTER (WHERE counted) AS stream_views,
       count(*) - count(*) FILTER (WHERE counted) AS lost
FROM w GROUP BY 1
