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
names AS (
    SELECT name, CAST(sum(price) AS DECIMAL(38,2)) AS revenue FROM lines GROUP BY name
),
shares AS (
    SELECT name, revenue, CAST(CAST(sign(CAST((revenue) * 100 AS HUGEINT)) * sign(CAST(((SELECT sum(revenue) FROM names)) * 100 AS HUGEINT)) * ((20000 * abs(CAST((revenue) * 100 AS HUGEINT)) + abs(CAST(((SELECT sum(revenue) FROM names)) * 100 AS HUGEINT))) // nullif(2 * abs(CAST(((SELECT sum(revenue) FROM names)) * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS share FROM names
)
SELECT name, revenue, share FROM shares ORDER BY revenue DESC NULLS FIRST, name
