SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, order_status, CAST(count(*) AS BIGINT) AS cnt
FROM cleaned_orders GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
