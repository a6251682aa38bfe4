-- One leaderboard text block per window of the hourly top 3.
WITH counts AS (
  SELECT item_id, (ts - ((ts % 300) + 300) % 300 + 300 * i) * 1000 AS window_end_ms, count(*) AS view_count
  FROM user_behavior, range(1, 13) r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1, 2
), top AS (
  SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS rank,
         item_id, view_count
  FROM counts QUALIFY rank <= 3
)
SELECT window_end_ms,
       repeat('=', 41) || chr(10) || '时间: ' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || (rank - 1) || ':   商品ID=' || item_id || '   浏览量=' || view_count || chr(10), '' ORDER BY rank)
       || repeat('=', 41) || chr(10) AS report
FROM top GROUP BY window_end_ms
