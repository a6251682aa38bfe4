WITH views AS (SELECT user_id, ts, ts - ((ts % 86400) + 86400) % 86400 AS day FROM user_behavior WHERE behavior = 'pv'),
marks AS (SELECT day, day + 300 * step AS mark FROM (SELECT DISTINCT day FROM views), range(1, 289) r(step)),
firsts AS (SELECT day, user_id, min(ts) AS ts FROM views GROUP BY ALL),
seen AS (SELECT mark, count(*) AS views FROM marks JOIN views USING (day) WHERE ts < mark GROUP BY mark),
met AS (SELECT mark, count(*) AS visitors FROM marks JOIN firsts USING (day) WHERE ts < mark GROUP BY mark)
SELECT mark * 1000 AS window_end_ms, views, visitors FROM seen JOIN met USING (mark)
