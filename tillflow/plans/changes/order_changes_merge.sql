-- needs: logged_changes
SELECT *, 'kept' AS action FROM order_headers
WHERE id NOT IN (SELECT row_id FROM logged_changes WHERE table_name = 'orders')
UNION ALL
SELECT unnest(img.orders), CASE WHEN row_id IN (SELECT id FROM order_headers) THEN 'updated' ELSE 'inserted' END
FROM logged_changes WHERE table_name = 'orders' AND is_last AND op <> 'd'
