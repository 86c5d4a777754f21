SELECT order_id, count(*) AS num_product, count(DISTINCT product_id) AS n_distinct_products,
    sum(quantity)::BIGINT AS n_units, sum(subtotal)::BIGINT AS order_total
FROM order_details GROUP BY order_id
