WITH o AS (SELECT order_id, min(creation_time) AS creation_time FROM shop_orders GROUP BY order_id)
SELECT o.order_id, o.creation_time, ua.time AS action_time,
       CAST(trunc(epoch_us(ua.time - o.creation_time) / 1000000.0) AS BIGINT) AS lag_seconds
FROM o JOIN user_actions ua ON ua.order_id = o.order_id
WHERE ua.action = 'create_order' AND CAST(o.creation_time AS DATE) <> CAST(ua.time AS DATE)
