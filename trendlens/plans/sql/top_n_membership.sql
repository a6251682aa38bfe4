-- Per item, its standing in the hourly top 3 over the whole table.
WITH counts AS (
  SELECT item_id, (ts - ((ts % 300) + 300) % 300 + 300 * i) * 1000 AS window_end_ms, count(*) AS view_count
  FROM user_behavior, range(1, 13) r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1, 2
), top AS (
  SELECT window_end_ms, item_id, view_count,
         CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS INTEGER) AS rank
  FROM counts QUALIFY rank <= 3
)
SELECT item_id, count(*) AS windows, min(rank) AS best_rank, min(window_end_ms) AS first_window_end_ms,
       max(window_end_ms) AS last_window_end_ms, max(view_count) AS max_view_count
FROM top GROUP BY item_id
