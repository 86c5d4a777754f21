-- needs: logged_changes
WITH written AS (
    SELECT *, 0 AS seq FROM order_details
    UNION ALL SELECT unnest(img.order_details), seq FROM logged_changes WHERE table_name = 'order_details' AND op <> 'd'
)
SELECT * EXCLUDE (seq), seq > 0 AS from_log FROM written w
WHERE NOT EXISTS (SELECT 1 FROM logged_changes c
        WHERE c.table_name = 'order_details' AND c.row_id = w.order_id AND c.line_id = w.product_id AND c.seq > w.seq)
    AND NOT EXISTS (SELECT 1 FROM logged_changes c
        WHERE c.table_name = 'orders' AND c.op = 'd' AND c.row_id = w.order_id AND c.seq > w.seq)
    AND NOT EXISTS (SELECT 1 FROM logged_changes c
        WHERE c.table_name = 'products' AND c.op = 'd' AND c.row_id = w.product_id AND c.seq > w.seq)
