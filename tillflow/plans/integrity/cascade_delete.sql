-- needs: logged_changes
WITH gone_orders AS (
    SELECT id FROM order_headers
    WHERE id IN (SELECT row_id FROM logged_changes WHERE op = 'd' AND table_name = 'orders')
), gone_products AS (
    SELECT id FROM products WHERE id IN (SELECT row_id FROM logged_changes WHERE op = 'd' AND table_name = 'products')
)
SELECT 'order_headers' AS table_name, id AS order_id, NULL::VARCHAR AS product_id, 1::BIGINT AS n_rows,
    'requested' AS cause
FROM gone_orders
UNION ALL SELECT 'products', NULL, id, 1, 'requested' FROM gone_products
UNION ALL SELECT 'order_details', order_id, product_id, count(*),
    CASE WHEN o.id IS NULL THEN 'product' WHEN p.id IS NULL THEN 'order' ELSE 'both' END
FROM order_details LEFT JOIN gone_orders o ON o.id = order_id LEFT JOIN gone_products p ON p.id = product_id
WHERE o.id IS NOT NULL OR p.id IS NOT NULL GROUP BY order_id, product_id, o.id, p.id
