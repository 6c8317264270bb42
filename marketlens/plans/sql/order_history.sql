, exports AS (
    SELECT DISTINCT order_id, exported_at, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    FROM purchase_orders
),
compared AS (
    SELECT *,
        lag(exported_at) OVER w IS NULL
        OR customer_id IS DISTINCT FROM lag(customer_id) OVER w
        OR order_status IS DISTINCT FROM lag(order_status) OVER w
        OR order_purchase_timestamp IS DISTINCT FROM lag(order_purchase_timestamp) OVER w
        OR order_approved_at IS DISTINCT FROM lag(order_approved_at) OVER w
        OR order_delivered_carrier_date IS DISTINCT FROM lag(order_delivered_carrier_date) OVER w
        OR order_delivered_customer_date IS DISTINCT FROM lag(order_delivered_customer_date) OVER w
        OR order_estimated_delivery_date IS DISTINCT FROM lag(order_estimated_delivery_date) OVER w AS changed
    FROM exports
    WINDOW w AS (PARTITION BY order_id ORDER BY exported_at)
),
numbered AS (
    SELECT *, sum(CAST(changed AS INTEGER)) OVER (PARTITION BY order_id ORDER BY exported_at) AS version FROM compared
),
versions AS (
    SELECT order_id, version, min(exported_at) AS valid_from, any_value(customer_id) AS customer_id,
           any_value(order_status) AS order_status, any_value(order_purchase_timestamp) AS order_purchase_timestamp,
           any_value(order_approved_at) AS order_approved_at,
           any_value(order_delivered_carrier_date) AS order_delivered_carrier_date,
           any_value(order_delivered_customer_date) AS order_delivered_customer_date,
           any_value(order_estimated_delivery_date) AS order_estimated_delivery_date
    FROM numbered GROUP BY order_id, version
)
SELECT order_id, CAST(version AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current,
       customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date
FROM versions
WINDOW w AS (PARTITION BY order_id ORDER BY version)
