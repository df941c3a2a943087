WITH known AS (SELECT DISTINCT order_id FROM shop_orders),
labelled AS (
    SELECT ua.*, CASE
        WHEN ua.user_id IS NULL THEN 'null_user_id'
        WHEN ua.order_id IS NULL THEN 'null_order_id'
        WHEN ua.action IS NULL OR ua.action NOT IN ('create_order', 'cancel_order') THEN 'unknown_action'
        WHEN ua.order_id NOT IN (SELECT order_id FROM known) THEN 'unknown_order'
        WHEN ua.time IS NULL THEN 'null_time'
    END AS reason
    FROM user_actions ua
)
SELECT user_id, order_id, action, time, reason FROM labelled WHERE reason IS NOT NULL
