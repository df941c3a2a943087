WITH starts AS (
    SELECT order_id, min(time) AS start FROM courier_actions
    WHERE order_id IS NOT NULL AND action = 'accept_order' GROUP BY order_id
),
spans AS (
    SELECT order_id, start, min(time) AS finish
    FROM starts JOIN courier_actions USING (order_id)
    WHERE action = 'deliver_order' AND time >= start GROUP BY ALL
),
moves AS (SELECT start AS moment, 1 AS started, 0 AS ended FROM spans UNION ALL SELECT finish, 0, 1 FROM spans),
hours AS (
    SELECT date_trunc('hour', moment)::TIMESTAMP AS hour, sum(started)::BIGINT AS accepted, sum(ended)::BIGINT AS delivered
    FROM moves GROUP BY 1
),
totals AS (
    SELECT moment, sum(sum(started - ended)) OVER (ORDER BY moment) AS open
    FROM (SELECT * FROM moves UNION ALL SELECT hour, 0, 0 FROM hours) GROUP BY moment
),
peaks AS (
    SELECT date_trunc('hour', moment)::TIMESTAMP AS hour, max(open)::BIGINT AS peak_open, arg_max(open, moment)::BIGINT AS open_at_end
    FROM totals GROUP BY 1
)
SELECT hour, accepted, delivered, peak_open, open_at_end FROM hours JOIN peaks USING (hour)
