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
SELECT courier_id, date, deliveries, CAST(deliveries * 150 AS DECIMAL(38,2)) AS pay,
       CAST(CASE WHEN deliveries >= 5 THEN CASE WHEN month(date) = 8 THEN 400 ELSE 500 END ELSE 0 END AS DECIMAL(38,2)) AS bonus,
       CAST(deliveries * 150 + CASE WHEN deliveries >= 5 THEN CASE WHEN month(date) = 8 THEN 400 ELSE 500 END ELSE 0 END AS DECIMAL(38,2)) AS earnings
FROM courier_days
