WITH first AS (SELECT user_id, min(time::DATE) AS cohort_date FROM user_actions WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY 1),
days AS (SELECT DISTINCT time::DATE AS date FROM user_actions WHERE time IS NOT NULL),
value AS (
    SELECT order_id, sum(price) AS value
    FROM (SELECT order_id, unnest(product_ids) AS product_id FROM shop_orders) JOIN products USING (product_id) GROUP BY 1
),
paid AS (
    SELECT order_id, any_value(user_id) AS user_id, any_value(time)::DATE AS date
    FROM user_actions WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1
),
active AS (
    SELECT cohort_date, time::DATE AS date, count(DISTINCT user_id) AS active_users
    FROM user_actions JOIN first USING (user_id) GROUP BY ALL
),
earned AS (
    SELECT cohort_date, date, sum(value) AS revenue
    FROM paid JOIN value USING (order_id) JOIN first USING (user_id) GROUP BY ALL
),
grid AS (
    SELECT cohort_date, date, users, coalesce(active_users, 0) AS active_users, coalesce(revenue, 0)::DECIMAL(38, 2) AS revenue
    FROM (SELECT cohort_date, count(*) AS users FROM first GROUP BY 1)
    JOIN days ON date >= cohort_date
    LEFT JOIN active USING (cohort_date, date) LEFT JOIN earned USING (cohort_date, date)
),
totals AS (SELECT *, (sum(revenue) OVER (PARTITION BY cohort_date ORDER BY date))::DECIMAL(38, 2) AS total_revenue FROM grid)
SELECT cohort_date, (date - cohort_date)::INT AS day_number, users, active_users,
       (((20000 * active_users + users) // (2 * users))::DECIMAL(38, 0) / 100)::DECIMAL(38, 2) AS retention,
       revenue, total_revenue,
       ((((total_revenue * 100)::HUGEINT * 2 + users) // (2 * users))::DOUBLE / 100)::DECIMAL(38, 2) AS lifetime_value
FROM totals
