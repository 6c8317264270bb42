SELECT product_id, CAST(avg(price) AS DOUBLE) AS avg_price
FROM distinct_lines GROUP BY product_id
ORDER BY avg_price DESC NULLS LAST, product_id ASC LIMIT 15
