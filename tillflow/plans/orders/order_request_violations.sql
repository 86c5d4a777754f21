-- needs: priced_entries
WITH checks(request_no, line_no, column_name, problem) AS (
    SELECT request_no, 0, 'order_id', CASE WHEN order_id IS NULL THEN 'null'
        WHEN length(order_id) > 250 THEN 'too_long' END
    FROM order_requests
    UNION ALL SELECT request_no, 0, 'ordered_at', CASE WHEN ordered_at IS NULL THEN 'null' END FROM order_requests
    UNION ALL SELECT request_no, 0, 'store_id', CASE WHEN store_id IS NULL THEN 'null'
        WHEN store_id NOT IN (SELECT id FROM stores) THEN 'unknown' END FROM order_requests
    UNION ALL SELECT request_no, 0, 'customer_id', CASE WHEN customer_id IS NULL THEN 'null'
        WHEN customer_id NOT IN (SELECT id FROM customers) THEN 'unknown' END FROM order_requests
    UNION ALL SELECT request_no, 0, 'payment_method_id', CASE WHEN payment_method_id IS NULL THEN 'null'
        WHEN payment_method_id NOT IN (SELECT id FROM payment_methods) THEN 'unknown' END FROM order_requests
    UNION ALL SELECT request_no, 0, 'basket', CASE WHEN basket IS NULL THEN 'null'
        WHEN len(basket) = 0 THEN 'empty' END FROM order_requests
    UNION ALL SELECT request_no, line_no, 'product_id', CASE WHEN product_id IS NULL THEN 'null'
        WHEN unit_price IS NULL THEN 'unknown' END FROM priced_entries
    UNION ALL SELECT request_no, line_no, 'quantity', CASE WHEN quantity IS NULL THEN 'null'
        WHEN overflows THEN 'overflow' END FROM priced_entries
)
SELECT * FROM checks WHERE problem IS NOT NULL
