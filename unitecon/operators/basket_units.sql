SELECT order_id, creation_time, CAST(p.position AS INTEGER) AS position, p.product_id
FROM shop_orders, LATERAL (SELECT unnest(generate_series(1, len(product_ids))) AS position,
                                  unnest(product_ids) AS product_id) p
WHERE len(product_ids) > 0
