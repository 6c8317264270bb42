, categories AS (
    SELECT DISTINCT product_id,
           nullif(lower(regexp_replace(product_category_name, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')), '') AS category
    FROM products
)
SELECT c.category, n.product_category_name_english AS category_english, o.year, o.month,
       count(DISTINCT l.order_id) AS orders, coalesce(sum(CAST(l.price AS DECIMAL(18,2))), 0) AS item_sales
FROM distinct_lines l JOIN cleaned_orders o ON l.order_id = o.order_id
LEFT JOIN categories c ON l.product_id = c.product_id
LEFT JOIN category_names n ON n.product_category_name = c.category
GROUP BY ALL
