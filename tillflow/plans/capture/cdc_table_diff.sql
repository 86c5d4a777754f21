SELECT id, CASE WHEN b.id IS NULL THEN 'c' WHEN a.id IS NULL THEN 'd' ELSE 'u' END AS op,
    b.name AS before_name, b.phone_number AS before_phone_number, b.updated_at AS before_updated_at,
    a.name AS after_name, a.phone_number AS after_phone_number, a.updated_at AS after_updated_at
FROM customers b FULL JOIN customers_resync a USING (id)
WHERE a.name IS DISTINCT FROM b.name OR a.phone_number IS DISTINCT FROM b.phone_number
    OR a.updated_at IS DISTINCT FROM b.updated_at
