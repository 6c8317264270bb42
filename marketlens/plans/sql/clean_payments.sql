SELECT * FROM cleaned_payments
