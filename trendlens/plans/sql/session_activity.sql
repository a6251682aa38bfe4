WITH marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= 1800, true) AS starts FROM user_behavior),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events, count(*) FILTER (behavior = 'pv') AS views
FROM numbered GROUP BY user_id, session
