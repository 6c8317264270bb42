SELECT customer_state, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS sales
FROM item_facts WHERE customer_state = 'SP' GROUP BY customer_state
