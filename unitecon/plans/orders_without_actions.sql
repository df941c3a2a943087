SELECT order_id, min(creation_time) AS creation_time, CAST(min(len(product_ids)) AS BIGINT) AS units
FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE order_id IS NOT NULL)
GROUP BY order_id
