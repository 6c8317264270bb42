SELECT o.weekday, o.hour, CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count,
       CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS total_sales
FROM cleaned_orders o JOIN cleaned_payments p ON o.order_id = p.order_id
GROUP BY o.weekday, o.hour ORDER BY o.weekday, o.hour
