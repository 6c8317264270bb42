SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, max(order_purchase_timestamp) AS last_purchase
FROM cleaned_orders GROUP BY customer_id ORDER BY customer_id
