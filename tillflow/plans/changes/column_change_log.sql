-- needs: logged_changes
SELECT log_file, log_pos, log_row, column_name, committed_at, table_name, row_id,
    CASE WHEN table_name = 'order_details' THEN line_id END AS product_id, old_value, new_value
FROM logged_changes, LATERAL (VALUES
        ('orders', 'id', old_row.orders.id::VARCHAR, new_row.orders.id::VARCHAR),
        ('orders', 'ordered_at', strftime(old_row.orders.ordered_at, '%Y-%m-%d %H:%M:%S.%f'),
            strftime(new_row.orders.ordered_at, '%Y-%m-%d %H:%M:%S.%f')),
        ('orders', 'store_id', old_row.orders.store_id::VARCHAR, new_row.orders.store_id::VARCHAR),
        ('orders', 'customer_id', old_row.orders.customer_id::VARCHAR, new_row.orders.customer_id::VARCHAR),
        ('orders', 'payment_method_id', old_row.orders.payment_method_id::VARCHAR,
            new_row.orders.payment_method_id::VARCHAR),
        ('orders', 'num_product', old_row.orders.num_product::VARCHAR, new_row.orders.num_product::VARCHAR),
        ('orders', 'status', old_row.orders.status::VARCHAR, new_row.orders.status::VARCHAR),
        ('order_details', 'order_id', old_row.order_details.order_id::VARCHAR, new_row.order_details.order_id::VARCHAR),
        ('order_details', 'product_id', old_row.order_details.product_id::VARCHAR,
            new_row.order_details.product_id::VARCHAR),
        ('order_details', 'quantity', old_row.order_details.quantity::VARCHAR, new_row.order_details.quantity::VARCHAR),
        ('order_details', 'discount_percent', old_row.order_details.discount_percent::VARCHAR,
            new_row.order_details.discount_percent::VARCHAR),
        ('order_details', 'subtotal', old_row.order_details.subtotal::VARCHAR, new_row.order_details.subtotal::VARCHAR),
        ('order_details', 'is_suggestion', old_row.order_details.is_suggestion::VARCHAR,
            new_row.order_details.is_suggestion::VARCHAR),
        ('customers', 'id', old_row.customers.id::VARCHAR, new_row.customers.id::VARCHAR),
        ('customers', 'name', old_row.customers.name::VARCHAR, new_row.customers.name::VARCHAR),
        ('customers', 'phone_number', old_row.customers.phone_number::VARCHAR, new_row.customers.phone_number::VARCHAR),
        ('products', 'id', old_row.products.id::VARCHAR, new_row.products.id::VARCHAR),
        ('products', 'name', old_row.products.name::VARCHAR, new_row.products.name::VARCHAR),
        ('products', 'category_id', old_row.products.category_id::VARCHAR, new_row.products.category_id::VARCHAR),
        ('products', 'unit_price', old_row.products.unit_price::VARCHAR, new_row.products.unit_price::VARCHAR)
    ) AS cells(of_table, column_name, old_value, new_value)
WHERE op = 'u' AND of_table = table_name AND old_value IS DISTINCT FROM new_value
    AND CASE table_name WHEN 'orders' THEN old_row.orders IS NOT NULL
        WHEN 'customers' THEN old_row.customers IS NOT NULL
        WHEN 'products' THEN old_row.products IS NOT NULL ELSE old_row.order_details IS NOT NULL END
