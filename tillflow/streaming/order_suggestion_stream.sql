-- needs: product_pair_affinity
WITH items AS (
    SELECT DISTINCT request_no, entry.product_id FROM (SELECT request_no, unnest(basket) AS entry FROM order_requests)
), best AS (
    SELECT request_no, p.id, sum(n_both)::BIGINT AS score, p.unit_price
    FROM items i JOIN product_pair_affinity USING (product_id) JOIN products p ON p.id = other_product_id
    WHERE NOT EXISTS (SELECT 1 FROM items had WHERE had.request_no = i.request_no AND had.product_id = p.id)
    GROUP BY request_no, p.id, p.unit_price
    QUALIFY row_number() OVER (PARTITION BY request_no ORDER BY sum(n_both) DESC, p.id) = 1
)
SELECT request_no, order_id, id AS suggested_product_id, score, unit_price
FROM order_requests LEFT JOIN best USING (request_no)
