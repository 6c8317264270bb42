SELECT (SELECT CAST(count(*) AS BIGINT) FROM cleaned_orders) AS total_orders,
       (SELECT CAST(sum(CAST(price AS DECIMAL(18,2))) AS DECIMAL(38,2)) FROM distinct_lines) AS total_sales,
       (SELECT CAST(count(*) AS BIGINT) FROM buyer_rows) AS total_customers
