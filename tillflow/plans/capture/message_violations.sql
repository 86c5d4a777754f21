-- needs: change_messages, declared_columns
WITH cells AS (
    SELECT topic, msg_partition, msg_offset, table_name, unnest([
        ('id', row_id), ('order_id', row_id), ('product_id', product_id), ('ordered_at', ordered_at::VARCHAR),
        ('store_id', store_id::VARCHAR), ('customer_id', customer_id::VARCHAR),
        ('payment_method_id', payment_method_id::VARCHAR), ('num_product', num_product::VARCHAR), ('status', status),
        ('quantity', quantity::VARCHAR), ('discount_percent', discount_percent::VARCHAR),
        ('subtotal', subtotal::VARCHAR), ('is_suggestion', is_suggestion::VARCHAR), ('name', name),
        ('phone_number', phone_number), ('category_id', category_id::VARCHAR), ('unit_price', unit_price::VARCHAR)
    ]::STRUCT(name VARCHAR, text VARCHAR)[]) AS cell
    FROM change_messages
    WHERE op <> 'd' AND table_name IN ('orders', 'order_details', 'customers', 'products')
)
SELECT topic, msg_partition, msg_offset, c.table_name, column_name,
    CASE WHEN cell.text IS NULL THEN 'null' ELSE 'too_long' END AS problem, cell.text AS field_text
FROM cells c JOIN declared_columns d
    ON d.table_name = replace(c.table_name, 'orders', 'order_headers') AND column_name = cell.name
WHERE (cell.text IS NULL AND column_name <> 'status') OR length(cell.text) > max_length
