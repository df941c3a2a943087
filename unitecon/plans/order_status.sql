WITH o AS (SELECT DISTINCT order_id FROM shop_orders),
u AS (SELECT order_id, count(*) FILTER (WHERE action = 'create_order') AS created_rows,
             count(*) FILTER (WHERE action = 'cancel_order') AS cancel_rows, count(*) AS events
      FROM user_actions WHERE order_id IS NOT NULL GROUP BY order_id),
c AS (SELECT order_id, bool_or(action = 'accept_order') AS accepted, bool_or(action = 'deliver_order') AS delivered,
             min(time) FILTER (WHERE action = 'deliver_order') AS delivered_at
      FROM courier_actions WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, coalesce(u.created_rows, 0) AS created_rows, coalesce(u.cancel_rows, 0) AS cancel_rows,
       coalesce(u.events = 1, false) AS paid, coalesce(c.accepted, false) AS accepted,
       coalesce(c.delivered, false) AS delivered, c.delivered_at
FROM o LEFT JOIN u ON u.order_id = o.order_id LEFT JOIN c ON c.order_id = o.order_id
