-- Page-view rows, unchanged.
SELECT user_id, item_id, category_id, behavior, ts, landed_at FROM user_behavior WHERE behavior = 'pv'
