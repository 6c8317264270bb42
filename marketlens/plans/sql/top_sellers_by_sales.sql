, seller_lines AS (
    SELECT l.seller_id, l.order_id, CAST(l.price AS DECIMAL(18,2)) AS price
    FROM distinct_lines l WHERE l.order_id IN (SELECT order_id FROM cleaned_orders)
), sellers AS (
    SELECT seller_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS items,
           CAST(sum(price) AS DECIMAL(38,2)) AS sales
    FROM seller_lines GROUP BY seller_id
)
SELECT seller_id, orders, items, sales, 100.0 * CAST(sales AS DOUBLE) / sum(CAST(sales AS DOUBLE)) OVER () AS share_pct
FROM sellers ORDER BY sales DESC NULLS LAST, seller_id LIMIT 20
