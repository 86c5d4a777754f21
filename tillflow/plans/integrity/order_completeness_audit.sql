WITH orders_seen AS (
    SELECT coalesce(h.id, d.order_id) AS order_id, store_id, num_product, count(d.order_id) AS n_rows,
        count(DISTINCT product_id) AS n_products
    FROM order_headers h FULL JOIN order_details d ON d.order_id = h.id GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN num_product IS NULL THEN 'no_header' WHEN n_rows = 0 AND num_product > 0 THEN 'no_lines'
    WHEN n_products < num_product THEN 'short' WHEN n_products > num_product THEN 'surplus'
    WHEN n_rows > n_products THEN 'repeated' END AS finding
FROM orders_seen WHERE finding IS NOT NULL
