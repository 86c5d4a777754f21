WITH records(target_table, header, fields) AS (
    SELECT 'stores', 'shop_id,shop_name,address,city,region', [id::VARCHAR, name, address, district, city] FROM stores
    UNION ALL SELECT 'payment_methods', 'id,method_name,bank', [id::VARCHAR, method_name, bank] FROM payment_methods
    UNION ALL SELECT 'product_categories', 'id,name', [id::VARCHAR, name] FROM product_categories
    UNION ALL SELECT 'products', 'id,name,category,unit_price', [id, name, category_id::VARCHAR, unit_price::VARCHAR]
    FROM products
    UNION ALL SELECT 'customers', 'id,name,phone_number', [id::VARCHAR, name, phone_number] FROM customers
)
SELECT target_table, fields[1] AS row_id, 'EFBBBF' AS file_start, header, array_to_string(list_transform(fields,
    lambda field: CASE WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"' ELSE field END
), ',') AS record_text
FROM records
