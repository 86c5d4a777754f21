-- Each header and line as first snapshotted or inserted.
-- needs: change_messages
SELECT * FROM change_messages
WHERE table_name IN ('orders', 'order_details') AND op IN ('r', 'c')
QUALIFY row_number() OVER (PARTITION BY table_name, row_id, product_id ORDER BY seq) = 1
