-- Rows per 5-minute event-time window by behaviour code.
SELECT (ts - ((ts % 300) + 300) % 300 + 300) * 1000 AS window_end_ms,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(*) FILTER (WHERE behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy')) AS other,
       count(*) AS total
FROM user_behavior GROUP BY 1
