, sales AS (
    SELECT customer_state AS state, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS sales
    FROM item_facts WHERE customer_state IS NOT NULL GROUP BY customer_state
)
SELECT s.state, s.sales, CAST(p.population AS BIGINT) AS population,
       CAST(s.sales AS DOUBLE) / p.population * 1000000 AS sales_per_capita
FROM sales s JOIN state_population p ON s.state = p.state
ORDER BY sales_per_capita DESC, s.state
