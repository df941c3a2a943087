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
kept AS (SELECT *, CAST(isodow(date) AS INTEGER) AS weekday_number FROM pairs
         WHERE date >= DATE '2022-08-26' AND date < DATE '2022-09-09'),
waud AS (
    SELECT weekday_number,
           CAST(sum(revenue) FILTER (WHERE is_paid) AS DECIMAL(38,2)) AS revenue,
           count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (WHERE is_paid) AS paying_users,
           count(DISTINCT order_id) FILTER (WHERE is_paid) AS paid_orders,
           count(DISTINCT date) AS days,
           rpad(dayname(min(date)), 9, ' ') AS weekday
    FROM kept GROUP BY weekday_number
)
SELECT weekday_number, revenue, users, paying_users, paid_orders, days FROM waud ORDER BY weekday_number
