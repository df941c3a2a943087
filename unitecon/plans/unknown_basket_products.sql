WITH u AS (SELECT order_id, unnest(product_ids) AS product_id FROM shop_orders)
SELECT product_id, count(*) AS units, count(DISTINCT order_id) AS orders FROM u
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id ORDER BY units DESC, product_id
