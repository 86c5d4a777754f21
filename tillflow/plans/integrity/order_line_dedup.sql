SELECT order_id, product_id, sum(quantity)::BIGINT AS quantity, max(discount_percent) AS discount_percent,
    sum(subtotal)::BIGINT AS subtotal, bool_or(is_suggestion) AS is_suggestion,
    (SELECT count(*) FROM order_details a WHERE a.order_id = d.order_id AND a.product_id = d.product_id) AS n_rows,
    count(*) AS n_distinct
FROM (SELECT DISTINCT * FROM order_details) d GROUP BY order_id, product_id
