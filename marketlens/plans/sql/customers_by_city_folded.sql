, folded AS (
    SELECT customer_id,
           trim(regexp_replace(lower(strip_accents(customer_city)), '\s+', ' ', 'g')) AS city_key
    FROM buyer_rows
)
SELECT city_key, CAST(count(DISTINCT customer_id) AS BIGINT) AS user_count
FROM folded GROUP BY city_key
ORDER BY user_count DESC, city_key ASC NULLS LAST LIMIT 20
