SELECT payment_type, CAST(count(*) AS BIGINT) AS cnt,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM cleaned_payments GROUP BY payment_type
ORDER BY cnt DESC, payment_type ASC NULLS LAST
