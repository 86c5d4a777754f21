-- needs: row_versions, logged_changes
WITH inserted AS (
    SELECT log_file, log_pos, log_row, row_id AS order_id, img.orders.store_id, img.orders.customer_id,
        img.orders.payment_method_id
    FROM logged_changes WHERE table_name = 'orders' AND op = 'c'
), in_force AS (
    SELECT log_file, log_pos, log_row, table_name, CASE WHEN op <> 'd' THEN cells END AS cells
    FROM (
        SELECT *, unnest(['store', 'customers', 'payment_method']) AS table_name,
            unnest([store_id, customer_id, payment_method_id])::VARCHAR AS row_id
        FROM inserted
    ) JOIN row_versions USING (table_name, row_id)
    WHERE place <= [log_file, log_pos, log_row]
    QUALIFY place = max(place) OVER (PARTITION BY log_file, log_pos, log_row, table_name)
)
SELECT inserted.*, s.cells[2] AS store_name, s.cells[4] AS district, s.cells[5] AS city, c.cells[2] AS customer_name,
    p.cells[2] AS method_name, p.cells[3] AS bank
FROM inserted
LEFT JOIN (FROM in_force WHERE table_name = 'store') s USING (log_file, log_pos, log_row)
LEFT JOIN (FROM in_force WHERE table_name = 'customers') c USING (log_file, log_pos, log_row)
LEFT JOIN (FROM in_force WHERE table_name = 'payment_method') p USING (log_file, log_pos, log_row)
