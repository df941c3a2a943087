WITH valued AS (
    SELECT u.order_id, sum(p.price) AS revenue
    FROM (SELECT order_id, unnest(product_ids) AS product_id FROM shop_orders) u
    LEFT JOIN products p ON p.product_id = u.product_id
    GROUP BY u.order_id
)
SELECT order_id, CAST(revenue AS DECIMAL(38,2)) AS revenue FROM valued
