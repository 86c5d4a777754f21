-- Every exported row and every change of the seven tables, with its values as text. An exported row's `place` is [].
-- needs: logged_changes, office_changes
SELECT * REPLACE (coalesce(place, []) AS place) FROM (
    SELECT 'store', id::VARCHAR, '', NULL, 'r', [id::VARCHAR, name, address, district, city,
        floor(epoch_us(updated_at) / 1000)::BIGINT::VARCHAR] FROM stores
    UNION ALL SELECT table_name, row_id, '', place, op, [id::VARCHAR, name, address, district, city,
        floor(epoch_us(updated_at) / 1000)::BIGINT::VARCHAR] FROM (SELECT table_name, row_id, op, [log_file, log_pos,
        log_row] AS place, unnest(img.store) FROM office_changes WHERE table_name = 'store')
    UNION ALL SELECT 'payment_method', id::VARCHAR, '', NULL, 'r', [id::VARCHAR, method_name, bank,
        floor(epoch_us(updated_at) / 1000)::BIGINT::VARCHAR] FROM payment_methods
    UNION ALL SELECT table_name, row_id, '', place, op, [id::VARCHAR, method_name, bank, floor(epoch_us(updated_at) /
        1000)::BIGINT::VARCHAR] FROM (SELECT table_name, row_id, op, [log_file, log_pos, log_row] AS place,
        unnest(img.payment_method) FROM office_changes WHERE table_name = 'payment_method')
    UNION ALL SELECT 'product_category', id::VARCHAR, '', NULL, 'r', [id::VARCHAR, name, floor(epoch_us(updated_at) /
        1000)::BIGINT::VARCHAR] FROM product_categories
    UNION ALL SELECT table_name, row_id, '', place, op, [id::VARCHAR, name, floor(epoch_us(updated_at) /
        1000)::BIGINT::VARCHAR] FROM (SELECT table_name, row_id, op, [log_file, log_pos, log_row] AS place,
        unnest(img.product_category) FROM office_changes WHERE table_name = 'product_category')
    UNION ALL SELECT 'products', id::VARCHAR, '', NULL, 'r', [id, name, category_id::VARCHAR, unit_price::VARCHAR,
        floor(epoch_us(updated_at) / 1000)::BIGINT::VARCHAR] FROM products
    UNION ALL SELECT table_name, row_id, '', place, op, [id, name, category_id::VARCHAR, unit_price::VARCHAR,
        floor(epoch_us(updated_at) / 1000)::BIGINT::VARCHAR] FROM (SELECT table_name, row_id, op, [log_file, log_pos,
        log_row] AS place, unnest(img.products) FROM logged_changes WHERE table_name = 'products')
    UNION ALL SELECT 'customers', id::VARCHAR, '', NULL, 'r', [id::VARCHAR, name, phone_number,
        floor(epoch_us(updated_at) / 1000)::BIGINT::VARCHAR] FROM customers
    UNION ALL SELECT table_name, row_id, '', place, op, [id::VARCHAR, name, phone_number, floor(epoch_us(updated_at) /
        1000)::BIGINT::VARCHAR] FROM (SELECT table_name, row_id, op, [log_file, log_pos, log_row] AS place,
        unnest(img.customers) FROM logged_changes WHERE table_name = 'customers')
    UNION ALL SELECT 'orders', id::VARCHAR, '', NULL, 'r', [id, floor(epoch_us(ordered_at) / 1000)::BIGINT::VARCHAR,
        store_id::VARCHAR, customer_id::VARCHAR, payment_method_id::VARCHAR, num_product::VARCHAR, status] FROM
        order_headers
    UNION ALL SELECT table_name, row_id, '', place, op, [id, floor(epoch_us(ordered_at) / 1000)::BIGINT::VARCHAR,
        store_id::VARCHAR, customer_id::VARCHAR, payment_method_id::VARCHAR, num_product::VARCHAR, status] FROM
        (SELECT table_name, row_id, op, [log_file, log_pos, log_row] AS place, unnest(img.orders) FROM logged_changes
        WHERE table_name = 'orders')
    UNION ALL SELECT 'order_details', order_id::VARCHAR, product_id, NULL, 'r', [order_id, product_id,
        quantity::VARCHAR, discount_percent::VARCHAR, subtotal::VARCHAR, is_suggestion::INT::VARCHAR] FROM
        order_details
    UNION ALL SELECT table_name, row_id, product_id, place, op, [order_id, product_id, quantity::VARCHAR,
        discount_percent::VARCHAR, subtotal::VARCHAR, is_suggestion::INT::VARCHAR] FROM (SELECT table_name, row_id,
        op, [log_file, log_pos, log_row] AS place, unnest(img.order_details) FROM logged_changes WHERE table_name =
        'order_details')
) versions(table_name, row_id, line_id, place, op, cells)
