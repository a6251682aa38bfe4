-- For each item bought, the 10 other items that most of its buyers bought too.
WITH bought AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS buyers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS INTEGER) AS rank, other_item_id, buyers
FROM pairs QUALIFY rank <= 10
