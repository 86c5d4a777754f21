SELECT id AS product_id, name AS product_name, unit_price FROM products
