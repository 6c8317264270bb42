, totals AS (
    SELECT customer_state, CAST(sum(total_sales) AS DECIMAL(38,2)) AS state_total
    FROM state_monthly_sales WHERE customer_state IS NOT NULL GROUP BY customer_state
), ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY state_total DESC, customer_state) AS INTEGER) AS state_rank FROM totals
)
SELECT t.customer_state, t.year, t.month, t.period, t.total_sales, r.state_total, r.state_rank
FROM state_monthly_sales t JOIN ranked r ON t.customer_state = r.customer_state
ORDER BY r.state_rank, t.year, t.month
