, held AS (SELECT DISTINCT l.order_id, l.product_id, o.customer_id FROM order_lines l JOIN cleaned_orders o ON l.order_id = o.order_id),
counts AS (SELECT product_id, count(DISTINCT order_id) AS orders FROM held GROUP BY product_id),
bought AS (SELECT DISTINCT b.customer_unique_id, h.product_id FROM held h JOIN buyer_rows b ON h.customer_id = b.customer_id),
together AS (
    SELECT a.product_id, b.product_id AS other, count(*) AS n
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
),
scores AS (
    SELECT o.customer_unique_id, t.other AS product_id, sum(t.n) AS score
    FROM bought o JOIN together t ON o.product_id = t.product_id
    GROUP BY o.customer_unique_id, t.other
),
ranked AS (
    SELECT p.customer_unique_id, c.product_id, coalesce(s.score, 0) AS score,
           row_number() OVER (PARTITION BY p.customer_unique_id
                              ORDER BY coalesce(s.score, 0) DESC, c.orders DESC, c.product_id) AS rank
    FROM (SELECT DISTINCT customer_unique_id FROM bought) p
    CROSS JOIN counts c
    LEFT JOIN scores s ON s.customer_unique_id = p.customer_unique_id AND s.product_id = c.product_id
    WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_unique_id = p.customer_unique_id AND o.product_id = c.product_id)
)
SELECT customer_unique_id, CAST(rank AS INTEGER) AS rank, product_id, CAST(score AS BIGINT) AS score FROM ranked WHERE rank <= 5
