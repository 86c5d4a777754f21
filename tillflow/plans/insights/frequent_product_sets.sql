WITH items AS (
    SELECT DISTINCT order_id, product_id FROM order_details
), twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS product_ids
    FROM items a JOIN items b USING (order_id) WHERE a.product_id < b.product_id
), threes AS (
    SELECT order_id, list_append(product_ids, product_id) AS product_ids
    FROM twos JOIN items USING (order_id) WHERE twos.product_ids[2] < product_id
), fours AS (
    SELECT order_id, list_append(product_ids, product_id) AS product_ids
    FROM threes JOIN items USING (order_id) WHERE threes.product_ids[3] < product_id
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS n_baskets,
    n_baskets / (SELECT count(DISTINCT order_id) FROM items) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY product_ids
HAVING count(*) >= 3 AND count(*) * 5000 >= (SELECT count(DISTINCT order_id) FROM items)
