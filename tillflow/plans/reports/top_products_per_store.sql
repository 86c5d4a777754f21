WITH sales AS (
    SELECT store_id, date_trunc('month', ordered_at)::DATE AS order_month, product_id, p.name AS product_name,
        sum(quantity)::BIGINT AS units, sum(subtotal)::BIGINT AS revenue
    FROM order_details JOIN order_headers h ON h.id = order_id JOIN products p ON p.id = product_id GROUP BY ALL
)
SELECT store_id, order_month,
    (row_number() OVER (PARTITION BY store_id, order_month ORDER BY units DESC, revenue DESC, product_id))::INT
        AS sales_rank,
    product_id, product_name, units, revenue,
    units / nullif(sum(units) OVER (PARTITION BY store_id, order_month), 0) AS unit_share
FROM sales QUALIFY sales_rank <= 3
