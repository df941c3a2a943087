WITH created AS (SELECT DISTINCT creation_time::DATE AS date FROM shop_orders WHERE creation_time IS NOT NULL),
reported AS (SELECT DISTINCT time::DATE AS as_of_date FROM user_actions WHERE time IS NOT NULL),
paid AS (
    SELECT as_of_date, order_id
    FROM reported JOIN user_actions ON time::DATE <= as_of_date
    WHERE order_id IS NOT NULL
    GROUP BY ALL HAVING count(*) = 1
),
units AS (SELECT order_id, creation_time::DATE AS date, unnest(product_ids) AS product_id FROM shop_orders),
sums AS (
    SELECT date, as_of_date, sum(price) AS revenue
    FROM units JOIN products USING (product_id) JOIN paid USING (order_id)
    GROUP BY ALL
),
shown AS (
    SELECT date, as_of_date, coalesce(revenue, 0)::DECIMAL(38, 2) AS revenue
    FROM created JOIN reported ON as_of_date >= date LEFT JOIN sums USING (date, as_of_date)
)
SELECT date, as_of_date, revenue,
       (revenue - lag(revenue) OVER (PARTITION BY date ORDER BY as_of_date))::DECIMAL(38, 2) AS change
FROM shown
