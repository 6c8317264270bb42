, chosen AS (
    SELECT customer_state FROM state_monthly_sales WHERE customer_state IS NOT NULL
    GROUP BY customer_state ORDER BY count(*) DESC, customer_state LIMIT 5
)
SELECT customer_state, year, month, period, order_count
FROM state_monthly_sales WHERE customer_state IN (SELECT customer_state FROM chosen)
ORDER BY customer_state, year, month
