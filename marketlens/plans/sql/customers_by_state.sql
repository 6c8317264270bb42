SELECT customer_state, CAST(count(DISTINCT customer_id) AS BIGINT) AS user_count
FROM buyer_rows GROUP BY customer_state
ORDER BY user_count DESC, customer_state ASC NULLS LAST LIMIT 15
