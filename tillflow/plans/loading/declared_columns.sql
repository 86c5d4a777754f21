-- The columns of the seven tables as declared.
SELECT * FROM (VALUES
    ('stores', 'id', 1, 'bigint', NULL, NULL), ('stores', 'name', 2, 'string', 20, NULL),
    ('stores', 'address', 3, 'string', 50, NULL), ('stores', 'district', 4, 'string', 50, NULL),
    ('stores', 'city', 5, 'string', 50, NULL), ('stores', 'updated_at', 6, 'timestamp_ntz', NULL, NULL),
    ('payment_methods', 'id', 1, 'bigint', NULL, NULL), ('payment_methods', 'method_name', 2, 'string', 20, NULL),
    ('payment_methods', 'bank', 3, 'string', 20, NULL),
    ('payment_methods', 'updated_at', 4, 'timestamp_ntz', NULL, NULL),
    ('product_categories', 'id', 1, 'bigint', NULL, NULL), ('product_categories', 'name', 2, 'string', 20, NULL),
    ('product_categories', 'updated_at', 3, 'timestamp_ntz', NULL, NULL),
    ('products', 'id', 1, 'string', 250, NULL), ('products', 'name', 2, 'string', 20, NULL),
    ('products', 'category_id', 3, 'bigint', NULL, 'product_categories'),
    ('products', 'unit_price', 4, 'int', NULL, NULL), ('products', 'updated_at', 5, 'timestamp_ntz', NULL, NULL),
    ('customers', 'id', 1, 'bigint', NULL, NULL), ('customers', 'name', 2, 'string', 20, NULL),
    ('customers', 'phone_number', 3, 'string', 15, NULL), ('customers', 'updated_at', 4, 'timestamp_ntz', NULL, NULL),
    ('order_headers', 'id', 1, 'string', 250, NULL), ('order_headers', 'ordered_at', 2, 'timestamp_ntz', NULL, NULL),
    ('order_headers', 'store_id', 3, 'bigint', NULL, 'stores'),
    ('order_headers', 'customer_id', 4, 'bigint', NULL, 'customers'),
    ('order_headers', 'payment_method_id', 5, 'bigint', NULL, 'payment_methods'),
    ('order_headers', 'num_product', 6, 'int', NULL, NULL), ('order_headers', 'status', 7, 'string', 5, NULL),
    ('order_details', 'order_id', 1, 'string', 250, 'order_headers'),
    ('order_details', 'product_id', 2, 'string', 250, 'products'), ('order_details', 'quantity', 3, 'int', NULL, NULL),
    ('order_details', 'discount_percent', 4, 'int', NULL, NULL), ('order_details', 'subtotal', 5, 'int', NULL, NULL),
    ('order_details', 'is_suggestion', 6, 'boolean', NULL, NULL)
) AS declared(table_name, column_name, ordinal, data_type, max_length, parent_table)
