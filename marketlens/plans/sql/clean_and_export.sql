SELECT * FROM cleaned_orders
