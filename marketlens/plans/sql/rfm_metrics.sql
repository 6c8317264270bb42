SELECT customer_id, last_purchase_date, frequency, monetary, recency FROM rfm_metrics
