WITH uncancelled AS (
    SELECT * FROM user_actions
    WHERE order_id IS NOT NULL
      AND order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
      AND NOT EXISTS (SELECT 1 FROM user_actions WHERE action = 'cancel_order' AND order_id IS NULL)
)
SELECT user_id, order_id, action, time FROM uncancelled
