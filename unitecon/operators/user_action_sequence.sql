SELECT user_id, order_id, action, time,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY time, order_id NULLS LAST, action) AS INTEGER) AS seq
FROM user_actions
