, held AS (SELECT DISTINCT l.order_id, l.product_id FROM order_lines l JOIN cleaned_orders o ON l.order_id = o.order_id),
counts AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(ca.orders) AS orders_a, any_value(cb.orders) AS orders_b,
       CAST(count(*) * (SELECT count(DISTINCT order_id) FROM held) AS DOUBLE) / (any_value(ca.orders) * any_value(cb.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN counts ca ON ca.product_id = a.product_id JOIN counts cb ON cb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
