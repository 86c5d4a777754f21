WITH sums AS (
    SELECT date_trunc('month', ordered_at)::DATE AS order_month, category_id, is_suggestion, count(*) AS n_lines,
        count(DISTINCT order_id) AS n_orders, sum(subtotal)::BIGINT AS gross,
        count(*) FILTER (discount_percent BETWEEN 1 AND 100) AS n_discounted,
        count(*) FILTER (discount_percent < 0 OR discount_percent > 100) AS n_bad_discount,
        coalesce(sum(subtotal::BIGINT * discount_percent) FILTER (discount_percent BETWEEN 1 AND 100), 0) / 100
            AS discount_value
    FROM order_details JOIN order_headers h ON h.id = order_id LEFT JOIN products p ON p.id = product_id GROUP BY ALL
)
SELECT *, gross / nullif(sum(gross) OVER (PARTITION BY order_month, category_id), 0) AS gross_share FROM sums
