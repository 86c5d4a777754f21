-- The first request without violations for each order id, with the values of its header.
-- needs: order_request_violations, priced_entries
SELECT request_no, order_id, store_id, customer_id,
    date_trunc('second', ordered_at + INTERVAL 500 MILLISECOND) AS ordered_at, len(basket)::INT AS num_product,
    (SELECT sum(amount) FROM priced_entries e
        WHERE e.request_no = r.request_no AND NOT overflows)::BIGINT AS order_total
FROM order_requests r WHERE request_no NOT IN (SELECT request_no FROM order_request_violations)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY request_no) = 1
