-- The 5 most active users of each UTC hour.
WITH counts AS (
  SELECT (ts - ((ts % 3600) + 3600) % 3600 + 3600) * 1000 AS window_end_ms, user_id,
         count(*) AS events, count(*) FILTER (WHERE behavior = 'pv') AS views
  FROM user_behavior GROUP BY 1, 2
)
SELECT window_end_ms, CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY events DESC, user_id) AS INTEGER) AS rank,
       user_id, events, views
FROM counts QUALIFY rank <= 5
