-- Per item, rows of each behaviour code and of anything else.
SELECT item_id,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(*) FILTER (WHERE behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy')) AS other
FROM user_behavior GROUP BY 1
