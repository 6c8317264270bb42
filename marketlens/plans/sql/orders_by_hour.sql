SELECT o.hour, CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count
FROM cleaned_orders o JOIN cleaned_payments p ON o.order_id = p.order_id
GROUP BY o.hour ORDER BY o.hour
