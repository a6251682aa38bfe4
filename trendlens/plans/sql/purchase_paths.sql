WITH events AS (SELECT DISTINCT user_id, item_id, behavior, ts FROM user_behavior)
SELECT b.user_id, b.item_id, b.ts AS buy_ts, count(v.ts) AS views, min(v.ts) AS first_view_ts, max(v.ts) AS last_view_ts
FROM events b LEFT JOIN events v
  ON v.behavior = 'pv' AND v.user_id = b.user_id AND v.item_id = b.item_id AND v.ts <= b.ts
WHERE b.behavior = 'buy' GROUP BY ALL
