WITH exported(table_name, is_new, names, cells, updated_at) AS (
    SELECT 'store', is_new, ['name', 'address', 'district', 'city'], [id::VARCHAR, name, address, district, city],
        updated_at
    FROM (SELECT false AS is_new, * FROM stores UNION ALL SELECT true, * FROM stores_resync)
    UNION ALL SELECT 'products', is_new, ['name', 'category_id', 'unit_price'],
        [id, name, category_id::VARCHAR, unit_price::VARCHAR], updated_at
    FROM (SELECT false AS is_new, * FROM products UNION ALL SELECT true, * FROM products_resync)
    UNION ALL SELECT 'customers', is_new, ['name', 'phone_number'], [id::VARCHAR, name, phone_number], updated_at
    FROM (SELECT false AS is_new, * FROM customers UNION ALL SELECT true, * FROM customers_resync)
    UNION ALL SELECT 'payment_method', is_new, ['method_name', 'bank'], [id::VARCHAR, method_name, bank], updated_at
    FROM (SELECT false AS is_new, * FROM payment_methods
        UNION ALL SELECT true, id, name, bank, updated_at FROM lookups_resync WHERE table_name = 'payment_method')
    UNION ALL SELECT 'product_category', is_new, ['name'], [id::VARCHAR, name], updated_at
    FROM (SELECT false AS is_new, * FROM product_categories
        UNION ALL SELECT true, id, name, updated_at FROM lookups_resync WHERE table_name = 'product_category')
), versions AS (
    SELECT table_name, is_new, cells[1] AS row_id, names || ['updated_at'] AS names,
        cells[2:] || [updated_at::VARCHAR] AS compared,
        cells || [floor(epoch_us(updated_at) / 1000)::BIGINT::VARCHAR] AS shown
    FROM exported
)
SELECT table_name, row_id,
    array_to_string(list_transform(coalesce(b.shown, a.shown), lambda cell: coalesce(cell, '\N')), '|') AS row_text,
    CASE WHEN a.is_new IS NULL THEN 'c' WHEN b.is_new IS NULL THEN 'd' ELSE 'u' END AS op,
    list_sort(list_filter(coalesce(a.names, b.names),
        lambda name, n: op = 'u' AND a.compared[n] IS DISTINCT FROM b.compared[n])) AS changed_columns
FROM (FROM versions WHERE NOT is_new) a FULL JOIN (FROM versions WHERE is_new) b USING (table_name, row_id)
WHERE a.compared IS DISTINCT FROM b.compared
