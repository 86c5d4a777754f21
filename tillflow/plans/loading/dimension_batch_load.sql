-- needs: classified_lines
WITH sizes(target_table, n) AS (
    SELECT 'stores', count(*) FROM stores UNION ALL SELECT 'payment_methods', count(*) FROM payment_methods
    UNION ALL SELECT 'product_categories', count(*) FROM product_categories
    UNION ALL SELECT 'products', count(*) FROM products UNION ALL SELECT 'customers', count(*) FROM customers
)
SELECT target_table,
    count(*) FILTER (outcome = 'loaded') AS n_loaded, count(*) FILTER (outcome = 'invalid') AS n_invalid,
    count(*) FILTER (outcome = 'orphan') AS n_orphan, count(*) FILTER (outcome = 'existing') AS n_existing,
    count(*) FILTER (outcome = 'duplicate') AS n_duplicate,
    count(*) FILTER (outcome = 'loaded' AND len(cut_columns) > 0) AS n_cut, n + n_loaded AS rows_after
FROM sizes LEFT JOIN classified_lines USING (target_table) GROUP BY target_table, n
