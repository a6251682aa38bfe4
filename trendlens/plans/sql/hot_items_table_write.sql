-- Hot items with the UTC day of the window end minus one millisecond.
WITH counts AS (
  SELECT item_id, (ts - ((ts % 300) + 300) % 300 + 300 * i) * 1000 AS window_end_ms, count(*) AS view_count
  FROM user_behavior, range(1, 13) r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1, 2
), top AS (
  SELECT window_end_ms,
         CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS INTEGER) AS rank,
         item_id, view_count
  FROM counts QUALIFY rank <= 3
)
SELECT CAST(DATE '1970-01-01' + CAST(floor((window_end_ms - 1) / 86400000) AS INTEGER) AS DATE) AS window_day,
       window_end_ms, rank, item_id, view_count
FROM top
