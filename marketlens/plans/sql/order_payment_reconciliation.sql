, paid AS (SELECT order_id, sum(payment_value) AS paid FROM cleaned_payments GROUP BY order_id),
charged AS (
    SELECT order_id, sum(coalesce(CAST(price AS DECIMAL(18,2)), 0) + CAST(freight_value AS DECIMAL(18,2))) AS charged
    FROM distinct_lines GROUP BY order_id
)
SELECT o.order_id, o.order_status, coalesce(p.paid, 0) AS paid, coalesce(c.charged, 0) AS charged,
       coalesce(p.paid, 0) - coalesce(c.charged, 0) AS difference,
       CASE WHEN p.order_id IS NULL THEN 'no_payment' WHEN c.order_id IS NULL THEN 'no_lines'
            WHEN p.paid = c.charged THEN 'matched' WHEN p.paid < c.charged THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM cleaned_orders o LEFT JOIN paid p ON o.order_id = p.order_id LEFT JOIN charged c ON o.order_id = c.order_id
