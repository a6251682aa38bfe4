-- Per item and UTC day: behaviour counts, distinct viewers and buyers, buyer share.
WITH rows AS (
  SELECT item_id, CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) AS day, user_id, behavior
  FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy')
)
SELECT item_id, day,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') > 0
            THEN CAST(count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS DOUBLE)
                 / count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') END AS buyer_share
FROM rows GROUP BY 1, 2
