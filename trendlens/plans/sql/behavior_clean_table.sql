-- One row per usable event, its code repaired and its category filled, with its copies.
WITH filled AS (
  SELECT item_id, min(category_id) AS agreed FROM user_behavior GROUP BY item_id HAVING count(DISTINCT category_id) = 1
), r AS (
  SELECT user_id, item_id, coalesce(category_id, agreed) AS category_id, ts, landed_at,
         lower(trim(behavior, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS behavior
  FROM user_behavior LEFT JOIN filled USING (item_id)
)
SELECT user_id, item_id, category_id, behavior, ts, min(landed_at) AS first_landed_at, count(*) AS copies
FROM r WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND ts <= epoch(landed_at)
GROUP BY user_id, item_id, category_id, behavior, ts
