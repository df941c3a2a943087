WITH paid AS (
    SELECT order_id FROM user_actions WHERE order_id IS NOT NULL
    GROUP BY order_id HAVING count(*) = 1
),
valued AS (
    SELECT u.order_id, sum(p.price) AS revenue
    FROM (SELECT order_id, unnest(product_ids) AS product_id FROM shop_orders) u
    LEFT JOIN products p ON p.product_id = u.product_id
    GROUP BY u.order_id
)
SELECT ua.user_id, count(*) AS events,
       count(*) FILTER (WHERE ua.order_id IN (SELECT order_id FROM paid)) AS paid_orders,
       CAST(sum(v.revenue) FILTER (WHERE ua.order_id IN (SELECT order_id FROM paid)) AS DECIMAL(38,2)) AS revenue,
       min(ua.time) AS first_time, max(ua.time) AS last_time
FROM user_actions ua LEFT JOIN valued v ON v.order_id = ua.order_id
WHERE ua.user_id IS NOT NULL GROUP BY ua.user_id
