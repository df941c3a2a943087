WITH paid AS (
    SELECT order_id FROM user_actions WHERE order_id IS NOT NULL
    GROUP BY order_id HAVING count(*) = 1
),
lines AS (
    SELECT u.order_id, u.creation_time, u.product_id, p.name, p.price
    FROM (SELECT order_id, creation_time, unnest(product_ids) AS product_id
          FROM shop_orders WHERE order_id IN (SELECT order_id FROM paid)) u
    JOIN products p ON p.product_id = u.product_id
),
daily AS (SELECT CAST(creation_time AS DATE) AS date, CAST(sum(price) AS DECIMAL(38,2)) AS revenue FROM lines GROUP BY 1),
prev AS (SELECT date, revenue, CAST(sum(revenue) OVER (ORDER BY date) AS DECIMAL(38,2)) AS total_revenue,
                lag(revenue) OVER (ORDER BY date) AS p FROM daily)
SELECT date, revenue, total_revenue, CAST(CAST(sign(CAST((revenue - p) * 100 AS HUGEINT)) * sign(CAST((p) * 100 AS HUGEINT)) * ((20000 * abs(CAST((revenue - p) * 100 AS HUGEINT)) + abs(CAST((p) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((p) * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS revenue_change FROM prev ORDER BY date
