, delivered AS (
    SELECT b.customer_state, strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
           date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) AS micros,
           o.order_estimated_delivery_date AS promised,
           CASE WHEN o.order_estimated_delivery_date IS NOT NULL
                 AND date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) > 0
                THEN date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) END AS late_days
    FROM cleaned_orders o JOIN buyer_rows b ON o.customer_id = b.customer_id
    WHERE o.order_delivered_customer_date IS NOT NULL
)
SELECT customer_state, month, CAST(count(*) AS BIGINT) AS delivered_orders,
       100.0 * (count(promised) - count(late_days)) / nullif(count(promised), 0) AS on_time_pct,
       CAST(sum(micros) AS DOUBLE) / count(*) / 86400000000.0 AS avg_delivery_days,
       CAST(avg(late_days) AS DOUBLE) AS avg_days_late
FROM delivered GROUP BY customer_state, month ORDER BY customer_state NULLS LAST, month
