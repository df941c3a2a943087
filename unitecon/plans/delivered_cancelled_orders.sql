WITH c AS (
    SELECT order_id, min(time) FILTER (WHERE action = 'cancel_order') AS first_cancel_time,
           count(*) FILTER (WHERE action = 'cancel_order') AS cancels, count(*) AS events
    FROM user_actions WHERE order_id IS NOT NULL GROUP BY order_id
),
d AS (
    SELECT order_id, min(time) AS first_delivery_time, arg_min(courier_id, (time, courier_id)) AS courier_id
    FROM courier_actions WHERE action = 'deliver_order' AND order_id IS NOT NULL GROUP BY order_id
)
SELECT c.order_id, c.first_cancel_time, d.first_delivery_time, d.courier_id, c.events = 1 AS paid
FROM c JOIN d ON d.order_id = c.order_id WHERE c.cancels > 0
