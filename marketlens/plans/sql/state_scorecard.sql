, accounts AS (
    SELECT customer_state, CAST(count(*) AS BIGINT) AS accounts FROM buyer_rows GROUP BY customer_state
), orders_per_state AS (
    SELECT b.customer_state, count(*) AS orders
    FROM cleaned_orders o JOIN buyer_rows b ON o.customer_id = b.customer_id GROUP BY b.customer_state
), pay AS (
    SELECT customer_state, sum(payment_value) AS payment_sales FROM payment_facts GROUP BY customer_state
), items AS (
    SELECT customer_state, sum(CAST(price AS DECIMAL(18,2))) AS item_sales FROM item_facts GROUP BY customer_state
)
SELECT a.customer_state, a.accounts,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(p.payment_sales, 0) AS DECIMAL(38,2)) AS payment_sales,
       CAST(coalesce(i.item_sales, 0) AS DECIMAL(38,2)) AS item_sales,
       CAST(sp.population AS BIGINT) AS population,
       CAST(coalesce(i.item_sales, 0) AS DOUBLE) / sp.population * 1000000 AS sales_per_capita
FROM accounts a
LEFT JOIN orders_per_state o ON a.customer_state IS NOT DISTINCT FROM o.customer_state
LEFT JOIN pay p ON a.customer_state IS NOT DISTINCT FROM p.customer_state
LEFT JOIN items i ON a.customer_state IS NOT DISTINCT FROM i.customer_state
LEFT JOIN state_population sp ON a.customer_state = sp.state
ORDER BY a.customer_state NULLS LAST
