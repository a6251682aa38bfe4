-- Each distinct raw behaviour value, its rows and whether it is a valid code.
SELECT behavior, count(*) AS rows, coalesce(behavior IN ('pv', 'cart', 'fav', 'buy'), false) AS valid
FROM user_behavior GROUP BY behavior
