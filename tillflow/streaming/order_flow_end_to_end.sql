-- needs: first_valid_requests, priced_entries
SELECT order_id, store_id, customer_id, ordered_at, num_product, order_total FROM first_valid_requests r
WHERE num_product <= (SELECT count(DISTINCT product_id) FROM priced_entries e WHERE e.request_no = r.request_no)
