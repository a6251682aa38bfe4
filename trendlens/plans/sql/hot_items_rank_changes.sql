-- Items entering or leaving the top 3 between consecutive 5-minute steps.
WITH counts AS (
  SELECT item_id, (ts - ((ts % 300) + 300) % 300 + 300 * i) * 1000 AS window_end_ms, count(*) AS view_count
  FROM user_behavior, range(1, 13) r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1, 2
), top AS (
  SELECT window_end_ms, item_id,
         CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS INTEGER) AS rank
  FROM counts QUALIFY rank <= 3
), prev AS (SELECT window_end_ms + 300000 AS window_end_ms, item_id, rank FROM top)
SELECT coalesce(c.window_end_ms, p.window_end_ms) AS window_end_ms, coalesce(c.item_id, p.item_id) AS item_id,
       CASE WHEN p.item_id IS NULL THEN 'enter' ELSE 'leave' END AS change, coalesce(c.rank, p.rank) AS rank
FROM top c FULL OUTER JOIN prev p ON c.window_end_ms = p.window_end_ms AND c.item_id = p.item_id
WHERE c.item_id IS NULL OR p.item_id IS NULL
