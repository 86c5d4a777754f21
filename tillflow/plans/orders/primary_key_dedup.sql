SELECT order_id, request_no, ordered_at, store_id, customer_id, payment_method_id, len(basket)::INT AS n_entries,
    count(*) OVER same_id AS n_requests,
    count(DISTINCT to_json((ordered_at, store_id, customer_id, payment_method_id, basket))::VARCHAR) OVER same_id
        AS n_versions
FROM order_requests WHERE order_id IS NOT NULL
WINDOW same_id AS (PARTITION BY order_id)
QUALIFY request_no = min(request_no) OVER same_id
