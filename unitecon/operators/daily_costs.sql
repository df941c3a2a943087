WITH paid AS (
    SELECT order_id FROM user_actions WHERE order_id IS NOT NULL
    GROUP BY order_id HAVING count(*) = 1
),
lines AS (
    SELECT u.order_id, u.creation_time, u.product_id, p.name, p.price
    FROM (SELECT order_id, creation_time, unnest(product_ids) AS product_id
          FROM shop_orders WHERE order_id IN (SELECT order_id FROM paid)) u
    JOIN products p ON p.product_id = u.product_id
),
vat_lines AS (
    SELECT order_id, product_id, name, price,
           CASE WHEN name IN ('сахар', 'сухарики', 'сушки', 'семечки', 'масло льняное', 'виноград', 'масло оливковое', 'арбуз', 'батон', 'йогурт', 'сливки', 'гречка', 'овсянка', 'макароны', 'баранина', 'апельсины', 'бублики', 'хлеб', 'горох', 'сметана', 'рыба копченая', 'мука', 'шпроты', 'сосиски', 'свинина', 'рис', 'масло кунжутное', 'сгущенка', 'ананас', 'говядина', 'соль', 'рыба вяленая', 'масло подсолнечное', 'яблоки', 'груши', 'лепешка', 'молоко', 'курица', 'лаваш', 'вафли', 'мандарины') THEN 11 ELSE 6 END AS k,
           CAST(CAST(sign(CAST((price) * 100 AS HUGEINT)) * sign(CAST((CASE WHEN name IN ('сахар', 'сухарики', 'сушки', 'семечки', 'масло льняное', 'виноград', 'масло оливковое', 'арбуз', 'батон', 'йогурт', 'сливки', 'гречка', 'овсянка', 'макароны', 'баранина', 'апельсины', 'бублики', 'хлеб', 'горох', 'сметана', 'рыба копченая', 'мука', 'шпроты', 'сосиски', 'свинина', 'рис', 'масло кунжутное', 'сгущенка', 'ананас', 'говядина', 'соль', 'рыба вяленая', 'масло подсолнечное', 'яблоки', 'груши', 'лепешка', 'молоко', 'курица', 'лаваш', 'вафли', 'мандарины') THEN 11 ELSE 6 END) * 100 AS HUGEINT)) * ((200 * abs(CAST((price) * 100 AS HUGEINT)) + abs(CAST((CASE WHEN name IN ('сахар', 'сухарики', 'сушки', 'семечки', 'масло льняное', 'виноград', 'масло оливковое', 'арбуз', 'батон', 'йогурт', 'сливки', 'гречка', 'овсянка', 'макароны', 'баранина', 'апельсины', 'бублики', 'хлеб', 'горох', 'сметана', 'рыба копченая', 'мука', 'шпроты', 'сосиски', 'свинина', 'рис', 'масло кунжутное', 'сгущенка', 'ананас', 'говядина', 'соль', 'рыба вяленая', 'масло подсолнечное', 'яблоки', 'груши', 'лепешка', 'молоко', 'курица', 'лаваш', 'вафли', 'мандарины') THEN 11 ELSE 6 END) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((CASE WHEN name IN ('сахар', 'сухарики', 'сушки', 'семечки', 'масло льняное', 'виноград', 'масло оливковое', 'арбуз', 'батон', 'йогурт', 'сливки', 'гречка', 'овсянка', 'макароны', 'баранина', 'апельсины', 'бублики', 'хлеб', 'горох', 'сметана', 'рыба копченая', 'мука', 'шпроты', 'сосиски', 'свинина', 'рис', 'масло кунжутное', 'сгущенка', 'ананас', 'говядина', 'соль', 'рыба вяленая', 'масло подсолнечное', 'яблоки', 'груши', 'лепешка', 'молоко', 'курица', 'лаваш', 'вафли', 'мандарины') THEN 11 ELSE 6 END) * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS tax
    FROM lines
),
order_vat AS (
    SELECT order_id, CAST(sum(price) AS DECIMAL(38,2)) AS revenue, CAST(sum(tax) AS DECIMAL(38,2)) AS tax
    FROM vat_lines GROUP BY order_id
),
sales AS (
    SELECT CAST(ua.time AS DATE) AS date, CAST(sum(o.revenue) AS DECIMAL(38,2)) AS revenue,
           CAST(sum(o.tax) AS DECIMAL(38,2)) AS tax, count(*) AS orders
    FROM order_vat o JOIN user_actions ua ON ua.order_id = o.order_id
    GROUP BY 1
),
sales_totals AS (
    SELECT date, revenue, tax, orders,
           CAST(sum(revenue) OVER (ORDER BY date) AS DECIMAL(38,2)) AS total_revenue,
           CAST(sum(tax) OVER (ORDER BY date) AS DECIMAL(38,2)) AS total_tax
    FROM sales
),
site AS (
    SELECT date, orders,
           CAST(orders * CASE WHEN month(date) = 8 THEN 140 ELSE 115 END AS DECIMAL(38,2)) AS assembly_cost,
           CAST(CASE WHEN month(date) = 8 THEN 120000 ELSE 150000 END AS DECIMAL(38,2)) AS fixed_cost
    FROM sales
),
deliveries AS (
    SELECT courier_id, order_id, CAST(time AS DATE) AS date FROM courier_actions
    WHERE action = 'deliver_order' AND order_id IN (SELECT order_id FROM paid)
),
courier_days AS (
    SELECT courier_id, date, count(*) AS deliveries FROM deliveries GROUP BY 1, 2
),
courier_costs AS (
    SELECT date,
           CAST(sum(deliveries) * 150 AS DECIMAL(38,2)) AS delivery_pay,
           CAST(count(*) FILTER (WHERE deliveries >= 5) * CASE WHEN month(date) = 8 THEN 400 ELSE 500 END AS DECIMAL(38,2)) AS bonus
    FROM courier_days GROUP BY date
),
costs AS (
    SELECT s.date, CAST(s.assembly_cost + s.fixed_cost AS DECIMAL(38,2)) AS site_costs,
           CAST(c.delivery_pay + c.bonus AS DECIMAL(38,2)) AS courier_costs
    FROM site s JOIN courier_costs c ON c.date = s.date
)
SELECT date, site_costs, courier_costs, CAST(site_costs + courier_costs AS DECIMAL(38,2)) AS costs FROM costs
