-- Lower-casing and stripping accents stands in for the collation. The two agree on Latin letters with marks.
WITH uses(table_name, id_kind, spelling, is_own, request_no) AS (
    SELECT 'products', 'product', id, true, NULL FROM products
    UNION ALL SELECT 'order_headers', 'order', id, true, NULL FROM order_headers
    UNION ALL SELECT 'order_details', 'order', order_id, false, NULL FROM order_details
    UNION ALL SELECT 'order_details', 'product', product_id, false, NULL FROM order_details
    UNION ALL SELECT 'order_requests', 'order', order_id, true, request_no FROM order_requests
    UNION ALL SELECT 'order_requests', 'product', unnest(basket).product_id, false, NULL FROM order_requests
), matched AS (
    SELECT *, coalesce(
        min(spelling) FILTER (is_own AND request_no IS NULL) OVER alike,
        CASE WHEN is_own THEN arg_min(spelling, request_no) OVER alike END
    ) AS canonical_id
    FROM uses WHERE spelling IS NOT NULL
    WINDOW alike AS (PARTITION BY id_kind, replace(strip_accents(lower(spelling)), 'đ', 'd'))
)
SELECT table_name, id_kind, spelling, canonical_id, count(*) AS n_uses,
    CASE WHEN canonical_id IS NULL THEN 'orphan' WHEN canonical_id = spelling THEN 'kept'
        WHEN is_own THEN 'duplicate' ELSE 'respelled' END AS outcome
FROM matched GROUP BY table_name, id_kind, spelling, canonical_id, is_own
