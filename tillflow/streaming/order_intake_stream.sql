-- needs: first_valid_requests, priced_entries
SELECT r.order_id, line_no, product_id, quantity::INT AS quantity, amount::INT AS subtotal, ordered_at, num_product
FROM first_valid_requests r JOIN priced_entries USING (request_no)
WHERE r.order_id NOT IN (SELECT id FROM order_headers)
