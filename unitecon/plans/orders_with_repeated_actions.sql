WITH r AS (
    SELECT order_id, count(*) AS action_rows,
           count(*) FILTER (WHERE action = 'create_order') AS create_rows,
           count(*) FILTER (WHERE action = 'cancel_order') AS cancel_rows
    FROM user_actions WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
),
rep AS (
    SELECT DISTINCT order_id FROM (
        SELECT order_id FROM user_actions WHERE order_id IS NOT NULL
        GROUP BY order_id, user_id, action, time HAVING count(*) >= 2)
)
SELECT r.order_id, r.action_rows, r.create_rows, r.cancel_rows,
       r.action_rows - r.create_rows - r.cancel_rows AS other_rows,
       r.order_id IN (SELECT order_id FROM rep) AS has_exact_repeat
FROM r
