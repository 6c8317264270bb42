SELECT customer_city, CAST(count(DISTINCT customer_id) AS BIGINT) AS user_count
FROM buyer_rows GROUP BY customer_city
ORDER BY user_count DESC, customer_city ASC NULLS LAST LIMIT 20
