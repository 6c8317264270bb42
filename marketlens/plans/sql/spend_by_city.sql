SELECT customer_city, CAST(sum(payment_value) AS DECIMAL(38,2)) AS gml_city
FROM payment_facts GROUP BY customer_city
ORDER BY gml_city DESC, customer_city ASC NULLS LAST LIMIT 15
