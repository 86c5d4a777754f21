WITH events(source_name, msg_key, after_json) AS (
    SELECT 'store', to_json({id: id}), to_json({
        id: id, name: name, address: address, district: district, city: city,
        updated_at: epoch_ms(date_trunc('millisecond', updated_at))}) FROM stores
    UNION ALL SELECT 'payment_method', to_json({id: id}), to_json({
        id: id, method_name: method_name, bank: bank,
        updated_at: epoch_ms(date_trunc('millisecond', updated_at))}) FROM payment_methods
    UNION ALL SELECT 'product_category', to_json({id: id}), to_json({
        id: id, name: name, updated_at: epoch_ms(date_trunc('millisecond', updated_at))}) FROM product_categories
    UNION ALL SELECT 'products', to_json({id: id}), to_json({
        id: id, name: name, category_id: category_id, unit_price: unit_price,
        updated_at: epoch_ms(date_trunc('millisecond', updated_at))}) FROM products
    UNION ALL SELECT 'customers', to_json({id: id}), to_json({
        id: id, name: name, phone_number: phone_number,
        updated_at: epoch_ms(date_trunc('millisecond', updated_at))}) FROM customers
    UNION ALL SELECT 'orders', to_json({id: id}), to_json({
        id: id, timestamp: epoch_ms(date_trunc('millisecond', ordered_at)), store_id: store_id,
        customer_id: customer_id, payment_method_id: payment_method_id, num_product: num_product,
        status: status}) FROM order_headers
    UNION ALL SELECT 'order_details', to_json({order_id: order_id}), to_json(d) FROM order_details d
)
SELECT 'mysql.cafe.' || source_name AS topic, msg_key::VARCHAR AS msg_key, 'r' AS op, after_json::VARCHAR AS after_json
FROM events
