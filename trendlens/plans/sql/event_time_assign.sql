-- Every row with the instant of its epoch-second timestamp.
SELECT user_id, item_id, category_id, behavior, ts, landed_at, to_timestamp(ts) AS event_time FROM user_behavior
