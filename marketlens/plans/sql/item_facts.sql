SELECT * FROM item_facts
