WITH o AS (SELECT order_id, CAST(min(creation_time) AS DATE) AS date FROM shop_orders GROUP BY order_id),
c AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL),
d AS (SELECT o.date, count(*) AS orders, count(c.order_id) AS cancelled FROM o LEFT JOIN c ON c.order_id = o.order_id GROUP BY o.date)
SELECT date, orders, cancelled, CAST(CAST(sign(CAST((cancelled) * 100 AS HUGEINT)) * sign(CAST((orders) * 100 AS HUGEINT)) * ((20000 * abs(CAST((cancelled) * 100 AS HUGEINT)) + abs(CAST((orders) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((orders) * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS cancel_rate FROM d
