SELECT order_status, CAST(count(*) AS BIGINT) AS cnt
FROM cleaned_orders GROUP BY order_status
ORDER BY cnt DESC, order_status ASC NULLS LAST
