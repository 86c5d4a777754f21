-- The headers with the number and sum of their lines.
SELECT h.*, h.ordered_at::DATE AS order_date, date_trunc('month', h.ordered_at)::DATE AS order_month,
    (SELECT count(*) FROM order_details d WHERE d.order_id = h.id) AS n_lines,
    (SELECT coalesce(sum(subtotal), 0) FROM order_details d WHERE d.order_id = h.id)::BIGINT AS order_total
FROM order_headers h
