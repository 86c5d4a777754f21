WITH dangling(child_table, child_column, missing_value, parent_table) AS (
    SELECT 'products', 'category_id', category_id::VARCHAR, 'product_categories' FROM products
    WHERE category_id NOT IN (SELECT id FROM product_categories)
    UNION ALL SELECT 'order_headers', 'store_id', store_id::VARCHAR, 'stores' FROM order_headers
    WHERE store_id NOT IN (SELECT id FROM stores)
    UNION ALL SELECT 'order_headers', 'customer_id', customer_id::VARCHAR, 'customers' FROM order_headers
    WHERE customer_id NOT IN (SELECT id FROM customers)
    UNION ALL SELECT 'order_headers', 'payment_method_id', payment_method_id::VARCHAR, 'payment_methods'
    FROM order_headers WHERE payment_method_id NOT IN (SELECT id FROM payment_methods)
    UNION ALL SELECT 'order_details', 'order_id', order_id, 'order_headers' FROM order_details
    WHERE order_id NOT IN (SELECT id FROM order_headers)
    UNION ALL SELECT 'order_details', 'product_id', product_id, 'products' FROM order_details
    WHERE product_id NOT IN (SELECT id FROM products)
)
SELECT *, count(*) AS n_rows FROM dangling GROUP BY ALL
