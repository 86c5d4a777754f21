-- needs: logged_changes
WITH replica AS (
    SELECT * FROM customers WHERE id::VARCHAR NOT IN (SELECT row_id FROM logged_changes WHERE table_name = 'customers')
    UNION ALL SELECT unnest(img.customers) FROM logged_changes WHERE table_name = 'customers' AND is_last AND op <> 'd'
)
SELECT id, CASE WHEN r.id IS NULL THEN 'missing' WHEN t.id IS NULL THEN 'extra' ELSE 'different' END AS drift,
    list_filter([
        CASE WHEN r.name IS DISTINCT FROM t.name THEN 'name' END,
        CASE WHEN r.phone_number IS DISTINCT FROM t.phone_number THEN 'phone_number' END,
        CASE WHEN r.updated_at IS DISTINCT FROM t.updated_at THEN 'updated_at' END
    ], lambda differing: differing IS NOT NULL AND r.id IS NOT NULL AND t.id IS NOT NULL) AS differing_columns,
    t.name, t.phone_number, t.updated_at
FROM replica r FULL JOIN customers_resync t USING (id) WHERE drift <> 'different' OR len(differing_columns) > 0
