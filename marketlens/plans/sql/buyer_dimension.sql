SELECT * FROM buyer_rows
