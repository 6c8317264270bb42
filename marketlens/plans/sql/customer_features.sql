SELECT customer_id, order_count, total_spent, last_purchase, last_purchase_year FROM customer_features
