SELECT user_id, order_id, action, time FROM user_actions
