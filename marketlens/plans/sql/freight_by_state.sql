SELECT b.customer_state, CAST(count(*) AS BIGINT) AS items,
       CAST(sum(CAST(l.price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS item_sales,
       CAST(sum(CAST(l.freight_value AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS freight,
       100.0 * CAST(sum(CAST(l.freight_value AS DECIMAL(18,2))) AS DOUBLE)
             / nullif(CAST(sum(CAST(l.price AS DECIMAL(18,2))) AS DOUBLE), 0) AS freight_pct
FROM distinct_lines l
JOIN cleaned_orders o ON l.order_id = o.order_id
JOIN buyer_rows b ON o.customer_id = b.customer_id
GROUP BY b.customer_state ORDER BY b.customer_state NULLS LAST
