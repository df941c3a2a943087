WITH paid AS (
    SELECT order_id FROM user_actions WHERE order_id IS NOT NULL
    GROUP BY order_id HAVING count(*) = 1
),
dates AS (SELECT DISTINCT CAST(time AS DATE) AS date FROM user_actions),
first_rows AS (
    SELECT user_id, CAST(time AS DATE) AS date, order_id,
           row_number() OVER (PARTITION BY user_id ORDER BY time, order_id NULLS LAST) AS rn
    FROM user_actions
)
SELECT d.date, count(f.rn) AS users
FROM dates d LEFT JOIN (SELECT * FROM first_rows WHERE rn = 1 AND order_id IN (SELECT order_id FROM paid)) f
  ON f.date = d.date
GROUP BY d.date
