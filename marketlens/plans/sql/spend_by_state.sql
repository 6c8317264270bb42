SELECT customer_state, CAST(sum(payment_value) AS DECIMAL(38,2)) AS gml_state
FROM payment_facts GROUP BY customer_state
ORDER BY gml_state DESC, customer_state ASC NULLS LAST
