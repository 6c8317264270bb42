, k AS (
    SELECT (SELECT count(*) FROM cleaned_orders) AS total_orders,
           (SELECT CAST(sum(CAST(price AS DECIMAL(18,2))) AS DECIMAL(38,2)) FROM distinct_lines) AS total_sales,
           (SELECT count(*) FROM buyer_rows) AS total_customers
)
SELECT format('{:,}', total_orders) AS orders_text,
       'R$' || format('{:,.2f}', CAST(total_sales AS DOUBLE)) AS sales_text,
       format('{:,}', total_customers) AS customers_text
FROM k
