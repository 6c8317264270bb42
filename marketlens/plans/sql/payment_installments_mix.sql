, counts AS (
    SELECT payment_type, payment_installments, CAST(count(*) AS BIGINT) AS payments,
           CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_value
    FROM cleaned_payments GROUP BY payment_type, payment_installments
)
SELECT payment_type, payment_installments, payments, total_value,
       100.0 * payments / sum(payments) OVER (PARTITION BY payment_type) AS share_of_type
FROM counts ORDER BY payment_type NULLS LAST, payment_installments
