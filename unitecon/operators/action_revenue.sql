WITH paid AS (
    SELECT order_id FROM user_actions WHERE order_id IS NOT NULL
    GROUP BY order_id HAVING count(*) = 1
),
valued AS (
    SELECT u.order_id, sum(p.price) AS revenue
    FROM (SELECT order_id, unnest(product_ids) AS product_id FROM shop_orders) u
    LEFT JOIN products p ON p.product_id = u.product_id
    GROUP BY u.order_id
),
pairs AS (
    SELECT CAST(ua.time AS DATE) AS date, ua.user_id, v.order_id, ua.action,
           CAST(v.revenue AS DECIMAL(38,2)) AS revenue, v.order_id IN (SELECT order_id FROM paid) AS is_paid
    FROM valued v LEFT JOIN user_actions ua ON ua.order_id = v.order_id
)
SELECT date, user_id, order_id, action, revenue, is_paid FROM pairs
