-- Events held by more than one row, with copies and distinct landing times.
SELECT user_id, item_id, category_id, behavior, ts, count(*) AS copies, count(DISTINCT landed_at) AS files
FROM user_behavior GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1
