-- The changes in the back office's row log, once each. `img` holds the image.
WITH imaged AS (
    SELECT DISTINCT *, CASE WHEN op = 'd' THEN old_row ELSE new_row END AS img
    FROM binlog_office_rows WHERE db_name = 'cafe' AND op IN ('c', 'u', 'd')
)
SELECT *, CASE table_name WHEN 'store' THEN img.store.id WHEN 'payment_method' THEN img.payment_method.id
    WHEN 'product_category' THEN img.product_category.id END::VARCHAR AS row_id
FROM imaged WHERE row_id IS NOT NULL
