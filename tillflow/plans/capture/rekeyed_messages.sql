-- The messages of change_capture_rekey, without their partitions and offsets.
-- needs: logged_changes, office_changes
WITH keyed AS (
    SELECT table_name, log_file, log_pos, log_row, op,
        CASE table_name
            WHEN 'orders' THEN json_object('store_id', img.orders.store_id, 'id', row_id)
            WHEN 'order_details' THEN json_object('order_id', row_id, 'product_id', line_id)
            WHEN 'products' THEN json_object('id', row_id)
            ELSE json_object('id', img.customers.id) END::VARCHAR AS new_key,
        CASE WHEN table_name = 'orders' AND old_row.orders IS NOT NULL
                THEN json_object('store_id', old_row.orders.store_id, 'id', old_row.orders.id)
            WHEN table_name = 'order_details' AND old_row.order_details IS NOT NULL
                THEN json_object('order_id', old_row.order_details.order_id, 'product_id', old_row.order_details.product_id)
            WHEN table_name = 'products' AND old_row.products IS NOT NULL THEN json_object('id', old_row.products.id)
            WHEN table_name = 'customers' AND old_row.customers IS NOT NULL THEN json_object('id', old_row.customers.id)
        END::VARCHAR AS old_key
    FROM logged_changes
    UNION ALL
    SELECT table_name, log_file, log_pos, log_row, op, json_object('id', row_id::BIGINT)::VARCHAR,
        CASE WHEN table_name = 'store' AND old_row.store IS NOT NULL THEN json_object('id', old_row.store.id)
            WHEN table_name = 'payment_method' AND old_row.payment_method IS NOT NULL
                THEN json_object('id', old_row.payment_method.id)
            WHEN table_name = 'product_category' AND old_row.product_category IS NOT NULL
                THEN json_object('id', old_row.product_category.id)
        END::VARCHAR
    FROM office_changes
), counted AS (
    SELECT *, CASE WHEN op = 'u' AND old_key <> new_key THEN 3 WHEN op = 'd' THEN 2 ELSE 1 END AS n FROM keyed
)
SELECT 'mysql.cafe.' || table_name AS topic, log_file, log_pos, log_row, seq,
    CASE WHEN n < 3 THEN op WHEN seq < 3 THEN 'd' ELSE 'c' END AS op, seq = 2 AS is_tombstone,
    CASE WHEN n = 3 AND seq < 3 THEN old_key ELSE new_key END AS msg_key
FROM counted JOIN (VALUES (1), (2), (3)) places(seq) ON seq <= n
