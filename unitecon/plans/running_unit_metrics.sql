WITH paid AS (
    SELECT order_id FROM user_actions WHERE order_id IS NOT NULL
    GROUP BY order_id HAVING count(*) = 1
),
valued AS (
    SELECT u.order_id, sum(p.price) AS revenue
    FROM (SELECT order_id, unnest(product_ids) AS product_id FROM shop_orders) u
    LEFT JOIN products p ON p.product_id = u.product_id
    GROUP BY u.order_id
),
pairs AS (
    SELECT CAST(ua.time AS DATE) AS date, ua.user_id, v.order_id, ua.action,
           CAST(v.revenue AS DECIMAL(38,2)) AS revenue, v.order_id IN (SELECT order_id FROM paid) AS is_paid
    FROM valued v LEFT JOIN user_actions ua ON ua.order_id = v.order_id
),
uncancelled AS (
    SELECT * FROM user_actions
    WHERE order_id IS NOT NULL
      AND order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
      AND NOT EXISTS (SELECT 1 FROM user_actions WHERE action = 'cancel_order' AND order_id IS NULL)
),
dates AS (SELECT DISTINCT CAST(time AS DATE) AS date FROM user_actions),
first_rows AS (
    SELECT user_id, CAST(time AS DATE) AS date, order_id,
           row_number() OVER (PARTITION BY user_id ORDER BY time, order_id NULLS LAST) AS rn
    FROM user_actions
),
nu AS (SELECT d.date, count(f.rn) AS new_users FROM dates d
       LEFT JOIN (SELECT * FROM first_rows WHERE rn = 1) f ON f.date = d.date GROUP BY d.date),
npu AS (SELECT date, count(user_id) AS new_paying_users
        FROM (SELECT user_id, min(CAST(time AS DATE)) AS date FROM uncancelled GROUP BY user_id)
        WHERE user_id IS NOT NULL GROUP BY date),
per_day AS (SELECT date, sum(revenue) FILTER (WHERE is_paid) AS revenue,
                   count(DISTINCT order_id) FILTER (WHERE is_paid) AS paid_orders
            FROM pairs WHERE date IS NOT NULL GROUP BY date),
kept AS (SELECT p.date, p.revenue, p.paid_orders, nu.new_users, npu.new_paying_users
         FROM per_day p JOIN nu ON nu.date = p.date JOIN npu ON npu.date = p.date),
run AS (SELECT date, sum(revenue) OVER w AS r, sum(new_users) OVER w AS n,
               sum(new_paying_users) OVER w AS pu, sum(paid_orders) OVER w AS o
        FROM kept WINDOW w AS (ORDER BY date))
SELECT date, CAST(CAST(sign(CAST((r) * 100 AS HUGEINT)) * sign(CAST((n) * 100 AS HUGEINT)) * ((200 * abs(CAST((r) * 100 AS HUGEINT)) + abs(CAST((n) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((n) * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS running_arpu, CAST(CAST(sign(CAST((r) * 100 AS HUGEINT)) * sign(CAST((pu) * 100 AS HUGEINT)) * ((200 * abs(CAST((r) * 100 AS HUGEINT)) + abs(CAST((pu) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((pu) * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS running_arppu, CAST(CAST(sign(CAST((r) * 100 AS HUGEINT)) * sign(CAST((o) * 100 AS HUGEINT)) * ((200 * abs(CAST((r) * 100 AS HUGEINT)) + abs(CAST((o) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((o) * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS running_aov
FROM run ORDER BY date
