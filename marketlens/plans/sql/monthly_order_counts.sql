SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS order_count
FROM cleaned_orders GROUP BY 1 ORDER BY 1
