-- Per category and UTC hour, rows of each valid behaviour code.
SELECT category_id, (ts - ((ts % 3600) + 3600) % 3600 + 3600) * 1000 AS window_end_ms,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy
FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY 1, 2
