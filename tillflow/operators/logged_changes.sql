-- The changes in the row log, once each and numbered in log order. `img` holds the image.
WITH imaged AS (
    SELECT DISTINCT *, CASE WHEN op = 'd' THEN old_row ELSE new_row END AS img
    FROM binlog_rows WHERE db_name = 'cafe' AND op IN ('c', 'u', 'd')
), keyed AS (
    SELECT *,
        CASE table_name WHEN 'orders' THEN img.orders.id WHEN 'order_details' THEN img.order_details.order_id
            WHEN 'customers' THEN img.customers.id::VARCHAR WHEN 'products' THEN img.products.id END AS row_id,
        CASE WHEN table_name = 'order_details' THEN img.order_details.product_id ELSE '' END AS line_id
    FROM imaged
)
SELECT *, row_number() OVER (ORDER BY log_file, log_pos, log_row) AS seq,
    row_number() OVER (PARTITION BY table_name, row_id, line_id ORDER BY log_file DESC, log_pos DESC, log_row DESC) = 1
        AS is_last
FROM keyed WHERE row_id IS NOT NULL AND line_id IS NOT NULL
