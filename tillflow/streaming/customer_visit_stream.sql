WITH marked AS (
    SELECT *, coalesce(ordered_at > lag(ordered_at) OVER w + INTERVAL 30 MINUTE, true) AS is_start
    FROM order_headers WINDOW w AS (PARTITION BY customer_id, store_id ORDER BY ordered_at, id)
), numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY customer_id, store_id ORDER BY ordered_at, id) AS visit FROM marked
)
SELECT customer_id, store_id, min(ordered_at) AS visit_start, max(ordered_at) AS visit_end, count(*) AS n_orders,
    sum(num_product)::BIGINT AS n_products
FROM numbered GROUP BY customer_id, store_id, visit
