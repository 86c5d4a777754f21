WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT order_id, product_id FROM order_details)
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS n_both, a.n AS n_first, b.n AS n_second,
    n_both / a.n AS confidence, n_both * (SELECT count(DISTINCT order_id) FROM items) / (a.n * b.n) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
