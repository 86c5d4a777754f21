-- needs: priced_orders
SELECT order_month, level, CASE WHEN depth >= 1 THEN s.city END AS city,
    CASE WHEN depth >= 2 THEN s.district END AS district, CASE WHEN depth = 3 THEN o.store_id END AS store_id,
    count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers, sum(order_total)::BIGINT AS revenue
FROM priced_orders o LEFT JOIN stores s ON s.id = o.store_id,
    (VALUES ('chain', 0), ('city', 1), ('district', 2), ('store', 3)) AS levels(level, depth)
GROUP BY 1, 2, 3, 4, 5
