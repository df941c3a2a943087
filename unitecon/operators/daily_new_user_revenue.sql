WITH paid AS (
    SELECT order_id FROM user_actions WHERE order_id IS NOT NULL
    GROUP BY order_id HAVING count(*) = 1
),
paid_values AS (
    SELECT u.order_id, sum(p.price) AS revenue
    FROM (SELECT order_id, unnest(product_ids) AS product_id FROM shop_orders
          WHERE order_id IN (SELECT order_id FROM paid)) u
    JOIN products p ON p.product_id = u.product_id
    GROUP BY u.order_id
),
firsts AS (SELECT user_id, min(CAST(time AS DATE)) AS first_day FROM user_actions GROUP BY user_id),
nur AS (
    SELECT CAST(ua.time AS DATE) AS date, CAST(sum(v.revenue) AS DECIMAL(38,2)) AS revenue,
           CAST(sum(v.revenue) FILTER (WHERE f.user_id IS NOT NULL) AS DECIMAL(38,2)) AS new_users_revenue
    FROM paid_values v JOIN user_actions ua ON ua.order_id = v.order_id
    LEFT JOIN firsts f ON f.user_id = ua.user_id AND f.first_day = CAST(ua.time AS DATE)
    GROUP BY 1
)
SELECT date, revenue, new_users_revenue FROM nur
