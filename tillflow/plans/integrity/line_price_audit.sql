WITH lines AS (
    SELECT product_id, date_trunc('month', ordered_at)::DATE AS order_month,
        subtotal - unit_price::BIGINT * quantity AS difference,
        CASE WHEN quantity > 0 AND subtotal % quantity = 0 THEN subtotal::BIGINT // quantity END AS price
    FROM order_details JOIN order_headers h ON h.id = order_id JOIN products p ON p.id = product_id
), usual AS (
    SELECT product_id, order_month, price FROM lines WHERE price IS NOT NULL GROUP BY product_id, order_month, price
    QUALIFY row_number() OVER (PARTITION BY product_id, order_month ORDER BY count(*) DESC, price) = 1
)
SELECT product_id, order_month, count(*) AS n_lines, count(*) FILTER (difference < 0) AS n_under,
    count(*) FILTER (difference > 0) AS n_over, sum(difference)::BIGINT AS net_difference,
    min(usual.price) AS usual_price
FROM lines LEFT JOIN usual USING (product_id, order_month) GROUP BY product_id, order_month
