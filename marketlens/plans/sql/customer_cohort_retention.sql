, purchases AS (
    SELECT b.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS month
    FROM cleaned_orders o JOIN buyer_rows b ON o.customer_id = b.customer_id
),
firsts AS (SELECT person, min(month) AS cohort FROM purchases GROUP BY person),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT person) AS active_persons, 100.0 * count(DISTINCT person) / cohort_size AS retention_pct
FROM purchases JOIN firsts USING (person) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
