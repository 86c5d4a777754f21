SELECT h.id AS order_id, ordered_at, store_id, customer_id, num_product,
    coalesce(list({product_id: product_id, product_name: p.name, quantity: quantity, subtotal: subtotal}
        ORDER BY product_id, quantity, subtotal) FILTER (product_id IS NOT NULL), []) AS lines,
    coalesce(sum(subtotal), 0)::BIGINT AS order_total, count(DISTINCT product_id) >= num_product AS is_complete
FROM order_headers h LEFT JOIN order_details d ON d.order_id = h.id LEFT JOIN products p ON p.id = product_id
GROUP BY 1, 2, 3, 4, 5
