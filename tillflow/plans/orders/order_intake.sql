-- needs: order_request_violations, first_valid_requests
SELECT r.request_no, r.order_id,
    CASE WHEN r.request_no IN (SELECT request_no FROM order_request_violations) THEN 'invalid'
         WHEN r.order_id IN (SELECT id FROM order_headers) THEN 'existing'
         WHEN a.request_no IS NULL THEN 'duplicate' ELSE 'accepted' END AS outcome,
    a.ordered_at, a.num_product, a.order_total
FROM order_requests r
LEFT JOIN (SELECT * FROM first_valid_requests WHERE order_id NOT IN (SELECT id FROM order_headers)) a USING (request_no)
