SELECT * FROM payment_facts
