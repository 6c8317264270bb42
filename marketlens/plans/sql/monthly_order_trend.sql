SELECT year, month, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) AS period
FROM cleaned_orders GROUP BY year, month ORDER BY year, month
