SELECT DISTINCT customer_state FROM buyer_rows WHERE customer_state IS NOT NULL ORDER BY customer_state
