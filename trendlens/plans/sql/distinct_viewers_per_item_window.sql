-- Views and exact distinct viewers per item and sliding window.
SELECT item_id, (ts - ((ts % 300) + 300) % 300 + 300 * i) * 1000 AS window_end_ms,
       count(*) AS view_count, count(DISTINCT user_id) AS viewers
FROM user_behavior, range(1, 13) r(i)
WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
