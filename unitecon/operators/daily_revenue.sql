WITH paid AS (
    SELECT order_id FROM user_actions WHERE order_id IS NOT NULL
    GROUP BY order_id HAVING count(*) = 1
),
lines AS (
    SELECT u.order_id, u.creation_time, u.product_id, p.name, p.price
    FROM (SELECT order_id, creation_time, unnest(product_ids) AS product_id
          FROM shop_orders WHERE order_id IN (SELECT order_id FROM paid)) u
    JOIN products p ON p.product_id = u.product_id
)
SELECT CAST(creation_time AS DATE) AS date, CAST(sum(price) AS DECIMAL(38,2)) AS revenue FROM lines GROUP BY 1
