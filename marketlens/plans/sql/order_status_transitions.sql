, exports AS (SELECT DISTINCT order_id, exported_at, order_status FROM purchase_orders),
steps AS (
    SELECT order_id, lag(order_status) OVER w AS from_status, order_status AS to_status,
           row_number() OVER w AS rn
    FROM exports WINDOW w AS (PARTITION BY order_id ORDER BY exported_at)
)
SELECT from_status, to_status, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS transitions
FROM steps WHERE rn > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
ORDER BY transitions DESC, from_status ASC NULLS LAST, to_status ASC NULLS LAST
