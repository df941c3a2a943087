WITH paid AS (
    SELECT order_id FROM user_actions WHERE order_id IS NOT NULL
    GROUP BY order_id HAVING count(*) = 1
)
SELECT order_id FROM paid
