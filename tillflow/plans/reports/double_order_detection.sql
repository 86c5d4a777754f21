WITH baskets AS (
    SELECT order_id, list((product_id, quantity) ORDER BY product_id, quantity) AS basket
    FROM (SELECT DISTINCT order_id, product_id, quantity FROM order_details) GROUP BY order_id
)
SELECT order_id, lag(id) OVER w AS previous_order_id, customer_id, store_id,
    floor(epoch(ordered_at - lag(ordered_at) OVER w))::BIGINT AS gap_seconds, len(basket)::INT AS n_pairs
FROM order_headers JOIN baskets ON order_id = id
WINDOW w AS (PARTITION BY customer_id, store_id, basket ORDER BY ordered_at, id)
QUALIFY ordered_at <= lag(ordered_at) OVER w + INTERVAL 120 SECOND
