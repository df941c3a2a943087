SELECT courier_id, CAST(time AS DATE) AS date, count(*) AS deliveries, count(*) >= 5 AS reached_five
FROM courier_actions WHERE action = 'deliver_order' GROUP BY 1, 2
