, counting AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(trim(order_purchase_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(order_purchase_timestamp), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM purchase_orders
)
SELECT strftime(ts, '%Y-%m') AS month, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM counting
WHERE ts BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00'
GROUP BY 1 ORDER BY 1
