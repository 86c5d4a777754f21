-- needs: change_messages
WITH deciding AS (
    SELECT * FROM change_messages WHERE table_name IN ('orders', 'order_details', 'customers', 'products')
    QUALIFY seq = max(seq) OVER (PARTITION BY table_name, row_id, product_id)
)
SELECT table_name, row_id, product_id, array_to_string(list_transform(CASE table_name
        WHEN 'orders' THEN [row_id, ordered_ms::VARCHAR, store_id::VARCHAR, customer_id::VARCHAR,
            payment_method_id::VARCHAR, num_product::VARCHAR, status]
        WHEN 'order_details' THEN [row_id, product_id, quantity::VARCHAR, discount_percent::VARCHAR, subtotal::VARCHAR,
            is_suggestion::INT::VARCHAR]
        WHEN 'customers' THEN [row_id, name, phone_number, updated_ms::VARCHAR]
        ELSE [row_id, name, category_id::VARCHAR, unit_price::VARCHAR, updated_ms::VARCHAR] END,
    lambda cell: coalesce(cell, '')), '|') AS row_text, log_file, log_pos, log_row
FROM deciding r
WHERE op <> 'd' AND NOT (table_name = 'order_details' AND (
    EXISTS (SELECT 1 FROM change_messages p
        WHERE p.op = 'd' AND p.table_name = 'orders' AND p.row_id = r.row_id AND p.seq > r.seq)
    OR EXISTS (SELECT 1 FROM change_messages p
        WHERE p.op = 'd' AND p.table_name = 'products' AND p.row_id = r.product_id AND p.seq > r.seq)))
