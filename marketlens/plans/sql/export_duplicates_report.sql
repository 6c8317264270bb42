, b AS (SELECT DISTINCT * FROM buyers), o AS (SELECT DISTINCT * FROM purchase_orders),
p AS (SELECT DISTINCT * FROM order_payments), l AS (SELECT DISTINCT * FROM order_lines)
SELECT 'buyers' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM buyers) AS rows,
       (SELECT CAST(count(*) AS BIGINT) FROM b) AS distinct_rows,
       (SELECT CAST(count(DISTINCT customer_id) AS BIGINT) FROM b) AS distinct_keys,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM b GROUP BY 1 HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'purchase_orders', (SELECT count(*) FROM purchase_orders), (SELECT count(*) FROM o),
       (SELECT count(DISTINCT order_id) FROM o),
       (SELECT count(*) FROM (SELECT order_id FROM o GROUP BY 1 HAVING count(*) > 1))
UNION ALL
SELECT 'order_payments', (SELECT count(*) FROM order_payments), (SELECT count(*) FROM p),
       (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM p)),
       (SELECT count(*) FROM (SELECT order_id, payment_sequential FROM p GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL
SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM l),
       (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM l)),
       (SELECT count(*) FROM (SELECT order_id, order_item_id FROM l GROUP BY 1, 2 HAVING count(*) > 1))
