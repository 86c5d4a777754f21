SELECT order_id, product_id, ordered_at::DATE AS order_date, ordered_at, status, store_id, district, city, customer_id,
    c.name AS customer_name, method_name, nullif(m.bank, 'null') AS bank, p.name AS product_name,
    k.name AS category_name, quantity, discount_percent, subtotal, is_suggestion
FROM order_details JOIN order_headers h ON h.id = order_id
LEFT JOIN stores s ON s.id = store_id LEFT JOIN customers c ON c.id = customer_id
LEFT JOIN payment_methods m ON m.id = payment_method_id LEFT JOIN products p ON p.id = product_id
LEFT JOIN product_categories k ON k.id = p.category_id
