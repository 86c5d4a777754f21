WITH children(table_name, id, child) AS (
    SELECT 'stores', p.id, c.id FROM stores p LEFT JOIN order_headers c ON c.store_id = p.id
    UNION ALL SELECT 'customers', p.id, c.id FROM customers p LEFT JOIN order_headers c ON c.customer_id = p.id
    UNION ALL SELECT 'payment_methods', p.id, c.id
    FROM payment_methods p LEFT JOIN order_headers c ON c.payment_method_id = p.id
    UNION ALL SELECT 'product_categories', p.id, c.id FROM product_categories p
        LEFT JOIN products c ON c.category_id = p.id
)
SELECT table_name, id, count(child) AS n_children, min(child) AS first_child, count(child) = 0 AS can_delete
FROM children GROUP BY table_name, id
