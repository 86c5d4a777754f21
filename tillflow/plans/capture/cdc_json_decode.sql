-- needs: change_messages
SELECT topic, msg_partition, msg_offset, table_name, op, log_file, log_pos, log_row, committed_at, row_id AS order_id,
    ordered_at, store_id, customer_id, payment_method_id, num_product, status
FROM change_messages WHERE table_name = 'orders'
UNION ALL BY NAME
SELECT topic, msg_partition, msg_offset, table_name, op, log_file, log_pos, log_row, committed_at, row_id AS order_id,
    product_id, quantity, discount_percent, subtotal, is_suggestion
FROM change_messages WHERE table_name = 'order_details'
