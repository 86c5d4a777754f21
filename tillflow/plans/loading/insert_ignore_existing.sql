SELECT * FROM customers_resync WHERE id NOT IN (SELECT id FROM customers)
