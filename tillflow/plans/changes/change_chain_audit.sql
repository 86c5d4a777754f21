-- needs: logged_changes
WITH events AS (
    SELECT 'orders' AS table_name, id AS row_id, 0 AS seq, to_json(h)::VARCHAR AS left_behind FROM order_headers h
    UNION ALL BY NAME SELECT 'customers' AS table_name, id::VARCHAR AS row_id, 0 AS seq,
        to_json([id::VARCHAR, name, phone_number])::VARCHAR AS left_behind FROM customers
    UNION ALL BY NAME SELECT table_name, row_id, seq, log_file, log_pos, log_row, op,
        CASE WHEN op <> 'd' THEN to_json(img.orders)::VARCHAR END AS left_behind,
        to_json(old_row.orders)::VARCHAR AS claimed
    FROM logged_changes WHERE table_name = 'orders'
    UNION ALL BY NAME SELECT table_name, row_id, seq, log_file, log_pos, log_row, op,
        CASE WHEN op <> 'd' THEN to_json([row_id, img.customers.name, img.customers.phone_number])::VARCHAR END
            AS left_behind,
        to_json([old_row.customers.id::VARCHAR, old_row.customers.name, old_row.customers.phone_number])::VARCHAR
            AS claimed
    FROM logged_changes WHERE table_name = 'customers'
), linked AS (
    SELECT *, lag(left_behind) OVER (PARTITION BY table_name, row_id ORDER BY seq) AS state FROM events
)
SELECT log_file, log_pos, log_row, table_name, row_id, op,
    CASE WHEN op = 'c' THEN CASE WHEN state IS NOT NULL THEN 'insert_of_live_row' END
         WHEN state IS NULL THEN 'change_of_missing_row'
         WHEN claimed IS DISTINCT FROM state THEN 'image_mismatch' END AS problem
FROM linked WHERE seq > 0 AND problem IS NOT NULL
