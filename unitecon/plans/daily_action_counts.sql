SELECT CAST(time AS DATE) AS date, action, count(*) AS events,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS users
FROM user_actions GROUP BY 1, 2
