WITH baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM (SELECT order_id, unnest(product_ids) AS product_id FROM shop_orders)
    WHERE product_id IN (SELECT product_id FROM products)
      AND order_id IN (SELECT order_id FROM user_actions WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
),
total AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
single AS (SELECT product_id, count(*) AS holding FROM baskets GROUP BY 1),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT p.product_id, other_product_id, orders, orders / a.holding AS confidence,
       n::DOUBLE * orders / (a.holding::DOUBLE * b.holding) AS lift
FROM pairs p, total, single a, single b
WHERE a.product_id = p.product_id AND b.product_id = other_product_id AND 1000 * orders >= n
