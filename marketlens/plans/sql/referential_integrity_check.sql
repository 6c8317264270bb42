, pay AS (SELECT DISTINCT * FROM order_payments),
lin AS (SELECT * FROM distinct_lines)
SELECT 'orders_without_buyer' AS check_name,
       CAST(count(*) AS BIGINT) AS rows FROM current_orders o WHERE o.customer_id NOT IN (SELECT customer_id FROM buyers)
UNION ALL SELECT 'payments_without_order', CAST(count(*) AS BIGINT) FROM pay WHERE order_id NOT IN (SELECT order_id FROM current_orders)
UNION ALL SELECT 'lines_without_order', CAST(count(*) AS BIGINT) FROM lin WHERE order_id NOT IN (SELECT order_id FROM current_orders)
UNION ALL SELECT 'buyers_without_order', CAST(count(DISTINCT customer_id) AS BIGINT) FROM buyers WHERE customer_id NOT IN (SELECT customer_id FROM current_orders)
UNION ALL SELECT 'orders_without_payment', CAST(count(*) AS BIGINT) FROM current_orders WHERE order_id NOT IN (SELECT order_id FROM pay)
UNION ALL SELECT 'orders_without_line', CAST(count(*) AS BIGINT) FROM current_orders WHERE order_id NOT IN (SELECT order_id FROM lin)
