-- needs: logged_changes
WITH lines AS (
    SELECT l.log_file, l.log_pos, l.log_row, l.row_id AS order_id, l.line_id AS product_id,
        l.img.order_details.quantity AS quantity, l.img.order_details.subtotal AS subtotal, p.unit_price,
        CASE WHEN c.seq IS NULL THEN p.unit_price WHEN c.op <> 'd' THEN c.img.products.unit_price END AS price_in_force
    FROM logged_changes l
    LEFT JOIN products p ON p.id = l.line_id
    LEFT JOIN logged_changes c ON c.table_name = 'products' AND c.row_id = l.line_id AND c.seq < l.seq
    WHERE l.table_name = 'order_details' AND l.op = 'c'
    QUALIFY row_number() OVER (PARTITION BY l.seq ORDER BY c.seq DESC) = 1
)
SELECT * EXCLUDE (unit_price), CASE WHEN price_in_force IS NULL OR quantity IS NULL OR subtotal IS NULL THEN 'unpriced'
    WHEN subtotal = price_in_force::BIGINT * quantity THEN 'ok'
    WHEN subtotal = unit_price::BIGINT * quantity THEN 'stale' ELSE 'wrong' END AS verdict
FROM lines
