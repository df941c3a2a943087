WITH uncancelled AS (
    SELECT * FROM user_actions
    WHERE order_id IS NOT NULL
      AND order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
      AND NOT EXISTS (SELECT 1 FROM user_actions WHERE action = 'cancel_order' AND order_id IS NULL)
),
firsts AS (SELECT user_id, min(CAST(time AS DATE)) AS date FROM uncancelled GROUP BY user_id)
SELECT date, count(user_id) AS new_paying_users FROM firsts WHERE user_id IS NOT NULL GROUP BY date
