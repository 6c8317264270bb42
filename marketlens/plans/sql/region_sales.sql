SELECT customer_state, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS sales
FROM item_facts WHERE customer_state IS NOT NULL GROUP BY customer_state
ORDER BY sales DESC NULLS LAST, customer_state ASC LIMIT 10
