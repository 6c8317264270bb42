, items AS (
    SELECT l.seller_id, l.shipping_limit_date AS due, o.order_delivered_carrier_date AS sent
    FROM distinct_lines l JOIN cleaned_orders o ON l.order_id = o.order_id
)
SELECT seller_id, count(*) AS items, count(*) FILTER (due IS NOT NULL AND sent IS NOT NULL) AS dispatched_items,
       count(*) FILTER (sent > due) AS late_items,
       100.0 * count(*) FILTER (sent > due) / nullif(count(*) FILTER (due IS NOT NULL AND sent IS NOT NULL), 0) AS late_pct,
       avg(date_diff('microsecond', due, sent)) FILTER (sent > due) / 3600000000.0 AS avg_hours_late
FROM items GROUP BY seller_id
