-- For items with rows lacking a category, the single category of the other rows.
SELECT item_id, count(*) FILTER (WHERE category_id IS NULL) AS null_rows,
       count(DISTINCT category_id) AS categories,
       CASE WHEN count(DISTINCT category_id) = 1 THEN min(category_id) END AS category_id
FROM user_behavior GROUP BY item_id HAVING count(*) FILTER (WHERE category_id IS NULL) > 0
