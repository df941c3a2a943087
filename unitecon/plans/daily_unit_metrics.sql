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
),
aud AS (
    SELECT date,
           CAST(sum(revenue) FILTER (WHERE is_paid) AS DECIMAL(38,2)) AS revenue,
           count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (WHERE is_paid) AS paying_users,
           count(DISTINCT order_id) FILTER (WHERE is_paid) AS paid_orders
    FROM pairs GROUP BY date
)
SELECT date, CAST(CAST(sign(CAST((revenue) * 100 AS HUGEINT)) * sign(CAST((users) * 100 AS HUGEINT)) * ((200 * abs(CAST((revenue) * 100 AS HUGEINT)) + abs(CAST((users) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((users) * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS arpu, CAST(CAST(sign(CAST((revenue) * 100 AS HUGEINT)) * sign(CAST((paying_users) * 100 AS HUGEINT)) * ((200 * abs(CAST((revenue) * 100 AS HUGEINT)) + abs(CAST((paying_users) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((paying_users) * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS arppu,
       CAST(CAST(sign(CAST((revenue) * 100 AS HUGEINT)) * sign(CAST((paid_orders) * 100 AS HUGEINT)) * ((200 * abs(CAST((revenue) * 100 AS HUGEINT)) + abs(CAST((paid_orders) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((paid_orders) * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS aov
FROM aud ORDER BY date NULLS LAST
