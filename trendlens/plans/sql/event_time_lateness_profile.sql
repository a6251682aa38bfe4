-- Per landed batch: rows, future rows, rows behind the event-time frontier of earlier batches.
WITH stats AS (
  SELECT landed_at, count(*) AS rows, count(*) FILTER (WHERE ts > epoch(landed_at)) AS future_rows,
         max(ts) FILTER (WHERE ts <= epoch(landed_at)) AS max_ts
  FROM user_behavior GROUP BY landed_at
), fr AS (
  SELECT *, max(max_ts) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier FROM stats
), behind AS (
  SELECT u.landed_at, count(*) AS behind_rows, max(f.frontier - u.ts) AS max_behind_s
  FROM user_behavior u JOIN fr f USING (landed_at)
  WHERE u.ts <= epoch(u.landed_at) AND u.ts < f.frontier GROUP BY u.landed_at
)
SELECT f.landed_at, f.rows, f.future_rows, coalesce(b.behind_rows, 0) AS behind_rows, b.max_behind_s, f.max_ts
FROM fr f LEFT JOIN behind b USING (landed_at)
