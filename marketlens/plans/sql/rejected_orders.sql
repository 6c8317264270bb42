SELECT order_id, customer_id, raw_purchase_time AS order_purchase_timestamp,
       CASE WHEN raw_purchase_time IS NULL OR trim(raw_purchase_time) = '' THEN 'missing_purchase_time'
            WHEN order_purchase_timestamp IS NULL THEN 'unparseable_purchase_time'
            ELSE 'out_of_range' END AS reason
FROM parsed_orders
WHERE order_purchase_timestamp IS NULL
   OR order_purchase_timestamp NOT BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00'
