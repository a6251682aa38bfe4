-- Top 3 categories by views per window; views without a category left out.
WITH counts AS (
  SELECT category_id, (ts - ((ts % 300) + 300) % 300 + 300 * i) * 1000 AS window_end_ms, count(*) AS view_count
  FROM user_behavior, range(1, 13) r(i)
  WHERE behavior = 'pv' AND category_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1, 2
)
SELECT window_end_ms,
       CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, category_id) AS INTEGER) AS rank,
       category_id, view_count
FROM counts QUALIFY rank <= 3
