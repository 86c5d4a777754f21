-- needs: declared_columns
SELECT table_name, column_name, ordinal, data_type, max_length, column_name NOT IN ('updated_at', 'status') AS required,
    CASE column_name WHEN 'discount_percent' THEN '0' WHEN 'is_suggestion' THEN 'false' END AS default_value,
    parent_table,
    CASE table_name WHEN 'products' THEN (SELECT count(*) FROM products)
        WHEN 'product_categories' THEN (SELECT count(*) FROM product_categories) ELSE 0 END AS table_rows
FROM declared_columns
