-- needs: first_order_parts
WITH checked AS (
    SELECT h.row_id AS order_id, coalesce(sum(l.subtotal), 0)::BIGINT AS order_total, list_filter([
        CASE WHEN count(l.seq) > h.num_product THEN 'surplus_lines' END,
        CASE WHEN count(m.id) = 0 THEN 'unknown_payment_method' END,
        CASE WHEN count(l.seq) > count(p.id) THEN 'unknown_product' END,
        CASE WHEN count(s.id) = 0 THEN 'unknown_store' END,
        CASE WHEN bool_or(p.id IS NOT NULL AND (l.subtotal = p.unit_price::BIGINT * l.quantity) IS NOT true)
            THEN 'wrong_subtotal' END
    ], lambda problem: problem IS NOT NULL) AS problems
    FROM first_order_parts h
    LEFT JOIN first_order_parts l ON l.row_id = h.row_id AND l.table_name = 'order_details'
    LEFT JOIN products p ON p.id = l.product_id
    LEFT JOIN stores s ON s.id = h.store_id
    LEFT JOIN payment_methods m ON m.id = h.payment_method_id
    WHERE h.table_name = 'orders' GROUP BY h.row_id, h.num_product HAVING count(l.seq) >= h.num_product
)
SELECT *, len(problems) = 0 AS passed FROM checked
