-- One row per record and column of its target table, with the field bound to it and its problem, if any.
-- needs: csv_records
WITH layout(target_table, place, column_name, data_type, max_length) AS (VALUES
    ('stores', 1, 'id', 'bigint', NULL), ('stores', 2, 'name', 'string', 20), ('stores', 3, 'address', 'string', 50),
    ('stores', 4, 'district', 'string', 50), ('stores', 5, 'city', 'string', 50),
    ('payment_methods', 1, 'id', 'bigint', NULL), ('payment_methods', 2, 'method_name', 'string', 20),
    ('payment_methods', 3, 'bank', 'string', 20),
    ('product_categories', 1, 'id', 'bigint', NULL), ('product_categories', 2, 'name', 'string', 20),
    ('products', 1, 'id', 'string', 250), ('products', 2, 'name', 'string', 20),
    ('products', 3, 'category_id', 'bigint', NULL), ('products', 4, 'unit_price', 'int', NULL),
    ('customers', 1, 'id', 'bigint', NULL), ('customers', 2, 'name', 'string', 20),
    ('customers', 3, 'phone_number', 'string', 15)
)
SELECT file_name, line_no, target_table, place, column_name, f[place] AS field_text,
    CASE WHEN data_type = 'string' THEN left(field_text, max_length)
         WHEN NOT regexp_full_match(field_text, '-?[0-9]+') THEN NULL
         WHEN data_type = 'int' THEN TRY_CAST(field_text AS INT)::VARCHAR
         ELSE TRY_CAST(field_text AS BIGINT)::VARCHAR END AS stored_text,
    CASE WHEN field_text IS NULL THEN 'null' WHEN stored_text IS NULL THEN 'not_integer'
         WHEN length(field_text) > max_length THEN 'too_long' END AS problem
FROM csv_records JOIN layout USING (target_table) WHERE line_no <> 1
