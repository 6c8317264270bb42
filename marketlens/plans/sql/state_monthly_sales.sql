SELECT * FROM state_monthly_sales ORDER BY customer_state NULLS LAST, year, month
