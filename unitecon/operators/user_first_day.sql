SELECT user_id, min(CAST(time AS DATE)) AS date FROM user_actions WHERE user_id IS NOT NULL GROUP BY user_id
