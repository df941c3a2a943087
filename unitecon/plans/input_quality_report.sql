WITH so AS (SELECT * FROM shop_orders),
elems AS (SELECT unnest(product_ids) AS product_id FROM shop_orders),
known_orders AS (SELECT DISTINCT order_id FROM shop_orders)
SELECT 'shop_orders' AS table_name, 'repeated_rows' AS rule,
       (SELECT count(*) FROM so) - (SELECT count(*) FROM (SELECT DISTINCT * FROM so)) AS violations
UNION ALL SELECT 'shop_orders', 'null_basket', (SELECT count(*) FROM so WHERE product_ids IS NULL)
UNION ALL SELECT 'shop_orders', 'empty_basket', (SELECT count(*) FROM so WHERE len(product_ids) = 0)
UNION ALL SELECT 'shop_orders', 'unknown_product_units',
       (SELECT count(*) FROM elems e WHERE e.product_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = e.product_id))
UNION ALL SELECT 'products', 'null_name', (SELECT count(*) FROM products WHERE name IS NULL)
UNION ALL SELECT 'products', 'null_price', (SELECT count(*) FROM products WHERE price IS NULL)
UNION ALL SELECT 'user_actions', 'null_user_id', (SELECT count(*) FROM user_actions WHERE user_id IS NULL)
UNION ALL SELECT 'user_actions', 'null_order_id', (SELECT count(*) FROM user_actions WHERE order_id IS NULL)
UNION ALL SELECT 'user_actions', 'unknown_action',
       (SELECT count(*) FROM user_actions WHERE action IS NULL OR action NOT IN ('create_order', 'cancel_order'))
UNION ALL SELECT 'user_actions', 'unknown_order',
       (SELECT count(*) FROM user_actions WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM known_orders))
UNION ALL SELECT 'user_actions', 'repeated_rows',
       (SELECT count(*) FROM user_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_actions))
UNION ALL SELECT 'courier_actions', 'null_order_id', (SELECT count(*) FROM courier_actions WHERE order_id IS NULL)
UNION ALL SELECT 'courier_actions', 'unknown_action',
       (SELECT count(*) FROM courier_actions WHERE action IS NULL OR action NOT IN ('accept_order', 'deliver_order'))
UNION ALL SELECT 'courier_actions', 'unknown_order',
       (SELECT count(*) FROM courier_actions WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM known_orders))
