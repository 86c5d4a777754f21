-- Each record with its stored values `v` as text, the columns that were cut, and its outcome.
-- needs: bound_fields
WITH records AS (
    SELECT file_name, line_no, target_table, list(stored_text ORDER BY place) AS v,
        bool_or(stored_text IS NULL) AS is_invalid,
        coalesce(list(column_name ORDER BY column_name) FILTER (problem = 'too_long'), []) AS cut_columns
    FROM bound_fields GROUP BY ALL
), stored(target_table, id) AS (
    SELECT 'stores', id::VARCHAR FROM stores UNION ALL SELECT 'payment_methods', id::VARCHAR FROM payment_methods
    UNION ALL SELECT 'product_categories', id::VARCHAR FROM product_categories
    UNION ALL SELECT 'products', id FROM products UNION ALL SELECT 'customers', id::VARCHAR FROM customers
), categories AS (
    SELECT id::VARCHAR AS id FROM product_categories
    UNION SELECT v[1] FROM records WHERE target_table = 'product_categories' AND NOT is_invalid
), refusals AS (
    SELECT r.*, CASE WHEN is_invalid THEN 'invalid'
        WHEN r.target_table = 'products' AND v[3] NOT IN (SELECT id FROM categories) THEN 'orphan'
        WHEN s.id IS NOT NULL THEN 'existing' END AS refusal
    FROM records r LEFT JOIN stored s ON s.target_table = r.target_table AND s.id = r.v[1]
)
SELECT *, coalesce(refusal, CASE
    WHEN row_number() OVER (PARTITION BY target_table, v[1], refusal ORDER BY file_name, line_no) = 1 THEN 'loaded'
    ELSE 'duplicate' END) AS outcome
FROM refusals
