WITH paid AS (
    SELECT order_id FROM user_actions WHERE order_id IS NOT NULL
    GROUP BY order_id HAVING count(*) = 1
),
deliveries AS (
    SELECT courier_id, order_id, CAST(time AS DATE) AS date FROM courier_actions
    WHERE action = 'deliver_order' AND order_id IN (SELECT order_id FROM paid)
),
courier_days AS (
    SELECT courier_id, date, count(*) AS deliveries FROM deliveries GROUP BY 1, 2
)
SELECT date, count(*) AS deliveries, CAST(count(*) * 150 AS DECIMAL(38,2)) AS delivery_pay FROM deliveries GROUP BY date
