-- needs: declared_columns
WITH cells(table_name, column_name, cell) AS (
    SELECT 'stores', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stores)
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL SELECT 'payment_methods', * FROM (SELECT COLUMNS(*)::VARCHAR FROM payment_methods)
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL SELECT 'product_categories', * FROM (SELECT COLUMNS(*)::VARCHAR FROM product_categories)
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL SELECT 'customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL SELECT 'order_headers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_headers)
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL SELECT 'order_details', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_details)
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
), counts AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_null, count(cell) AS n_distinct,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
    CASE WHEN data_type = 'string' THEN max(length(cell))::INT END AS max_chars,
    CASE WHEN data_type = 'string'
        THEN coalesce(sum(n) FILTER (length(cell) >= max_length), 0)::BIGINT END AS n_at_limit
FROM declared_columns LEFT JOIN counts USING (table_name, column_name) GROUP BY table_name, column_name, data_type
