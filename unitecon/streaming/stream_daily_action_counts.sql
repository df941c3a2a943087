SELECT CAST(time AS DATE) AS date, action, count(*) AS events FROM user_actions GROUP BY 1, 2
