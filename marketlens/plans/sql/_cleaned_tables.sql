-- Cleaned tables shared by every reference query (DuckDB dialect).
WITH current_orders AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
           exported_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) AS rn
        FROM purchase_orders
    )
    WHERE rn = 1
),
parsed_orders AS (
    SELECT
        order_id, customer_id, order_status,
        order_purchase_timestamp AS raw_purchase_time,
        CASE WHEN regexp_full_match(regexp_replace(order_purchase_timestamp, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(regexp_replace(order_purchase_timestamp, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
        CASE WHEN regexp_full_match(regexp_replace(order_approved_at, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(regexp_replace(order_approved_at, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
        CASE WHEN regexp_full_match(regexp_replace(order_delivered_carrier_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(regexp_replace(order_delivered_carrier_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
        CASE WHEN regexp_full_match(regexp_replace(order_delivered_customer_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(regexp_replace(order_delivered_customer_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
        CASE WHEN regexp_full_match(regexp_replace(order_estimated_delivery_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(regexp_replace(order_estimated_delivery_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date,
        exported_at
    FROM current_orders
),
cleaned_orders AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
           exported_at,
           CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
           CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
           CAST(day(order_purchase_timestamp) AS INTEGER) AS day,
           CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour,
           CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS weekday
    FROM parsed_orders
    WHERE order_purchase_timestamp BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00'
),
buyer_rows AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY customer_state ASC NULLS LAST, customer_city ASC NULLS LAST,
                     customer_zip_code_prefix ASC NULLS LAST, customer_unique_id ASC NULLS LAST
        ) AS rn
        FROM buyers
    )
    WHERE rn = 1
),
cleaned_payments AS (
    SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments,
           CAST(payment_value AS DECIMAL(18,2)) AS payment_value
    FROM order_payments
    WHERE payment_value > 0 AND NOT isnan(payment_value) AND payment_installments > 0
),
distinct_lines AS (
    SELECT DISTINCT * FROM order_lines
),
payment_facts AS (
    SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
           o.customer_id, o.order_status, o.order_purchase_timestamp, o.year, o.month, o.hour, o.weekday,
           b.customer_city, b.customer_state
    FROM cleaned_payments p
    JOIN cleaned_orders o ON p.order_id = o.order_id
    JOIN buyer_rows b ON o.customer_id = b.customer_id
),
item_facts AS (
    SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price, l.freight_value,
           o.customer_id, o.order_status, o.order_purchase_timestamp, o.year, o.month,
           b.customer_city, b.customer_state
    FROM distinct_lines l
    JOIN cleaned_orders o ON l.order_id = o.order_id
    JOIN buyer_rows b ON o.customer_id = b.customer_id
),
customer_features AS (
    SELECT b.customer_id,
           CAST(count(o.order_id) AS BIGINT) AS order_count,
           CAST(coalesce(sum(p.payment_value), 0) AS DECIMAL(38,2)) AS total_spent,
           max(o.order_purchase_timestamp) AS last_purchase,
           CAST(coalesce(year(max(o.order_purchase_timestamp)), 0) AS INTEGER) AS last_purchase_year,
           CAST(count(DISTINCT o.order_id) AS BIGINT) AS distinct_orders
    FROM buyer_rows b
    LEFT JOIN cleaned_orders o ON b.customer_id = o.customer_id
    LEFT JOIN cleaned_payments p ON o.order_id = p.order_id
    GROUP BY b.customer_id
),
rfm_metrics AS (
    SELECT customer_id,
           last_purchase AS last_purchase_date,
           order_count AS frequency,
           distinct_orders,
           total_spent AS monetary,
           CAST(coalesce(floor(date_diff('microsecond', last_purchase, TIMESTAMP '2018-12-31 00:00:00') / 86400000000.0), 0) AS BIGINT) AS recency
    FROM customer_features
),
state_monthly_sales AS (
    SELECT customer_state, year, month,
           CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
           CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_sales,
           CAST(year * 12 + month AS INTEGER) AS period
    FROM payment_facts
    GROUP BY customer_state, year, month
)
