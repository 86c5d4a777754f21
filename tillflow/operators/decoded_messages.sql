-- Every message with the typed members of its payload and image, and the reason if it is no change message.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN
        CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value::JSON END END AS root
    FROM topic_messages
), payloads AS (
    SELECT *, CASE WHEN json_exists(root, 'payload') THEN root -> 'payload' ELSE root END AS payload FROM objects
), parts AS (
    SELECT *, payload -> 'source' AS source,
        CASE WHEN json_type(payload, 'op') = 'VARCHAR' THEN payload ->> 'op' END AS op,
        CASE WHEN op = 'd' THEN payload -> 'before' ELSE payload -> 'after' END AS image
    FROM payloads
), members AS (
    SELECT *,
        CASE WHEN json_type(source, 'db') = 'VARCHAR' THEN source ->> 'db' END AS db,
        CASE WHEN json_type(source, 'table') = 'VARCHAR' THEN source ->> 'table' END AS table_name,
        CASE WHEN json_type(source, 'pos') LIKE '%BIGINT' THEN TRY_CAST(source ->> 'pos' AS BIGINT) END AS log_pos,
        CASE WHEN json_type(source, 'row') LIKE '%BIGINT' THEN TRY_CAST(source ->> 'row' AS INT) END AS log_row,
        CASE WHEN json_type(source, 'ts_ms') LIKE '%BIGINT' THEN TRY_CAST(source ->> 'ts_ms' AS BIGINT) END
            AS commit_ms,
        TRY_CAST(regexp_extract(CASE WHEN json_type(source, 'file') = 'VARCHAR' THEN source ->> 'file' END,
            '\.([0-9]+)$', 1) AS BIGINT) AS log_file,
        CASE WHEN json_type(image, 'id') = 'VARCHAR' THEN image ->> 'id' END AS text_id,
        CASE WHEN json_type(image, 'id') LIKE '%BIGINT' THEN TRY_CAST(image ->> 'id' AS BIGINT) END AS number_id,
        CASE WHEN json_type(image, 'order_id') = 'VARCHAR' THEN image ->> 'order_id' END AS order_id,
        CASE WHEN json_type(image, 'product_id') = 'VARCHAR' THEN image ->> 'product_id' END AS line_product_id,
        CASE WHEN json_type(image, 'timestamp') LIKE '%BIGINT' THEN TRY_CAST(image ->> 'timestamp' AS BIGINT) END
            AS ordered_ms,
        CASE WHEN json_type(image, 'store_id') LIKE '%BIGINT' THEN TRY_CAST(image ->> 'store_id' AS BIGINT) END
            AS store_id,
        CASE WHEN json_type(image, 'customer_id') LIKE '%BIGINT' THEN TRY_CAST(image ->> 'customer_id' AS BIGINT) END
            AS customer_id,
        CASE WHEN json_type(image, 'payment_method_id') LIKE '%BIGINT'
            THEN TRY_CAST(image ->> 'payment_method_id' AS BIGINT) END
            AS payment_method_id,
        CASE WHEN json_type(image, 'num_product') LIKE '%BIGINT' THEN TRY_CAST(image ->> 'num_product' AS INT) END
            AS num_product,
        CASE WHEN json_type(image, 'status') = 'VARCHAR' THEN image ->> 'status' END AS status,
        CASE WHEN json_type(image, 'quantity') LIKE '%BIGINT' THEN TRY_CAST(image ->> 'quantity' AS INT) END
            AS quantity,
        CASE WHEN json_type(image, 'discount_percent') LIKE '%BIGINT'
            THEN TRY_CAST(image ->> 'discount_percent' AS INT) END
            AS discount_percent,
        CASE WHEN json_type(image, 'subtotal') LIKE '%BIGINT' THEN TRY_CAST(image ->> 'subtotal' AS INT) END
            AS subtotal,
        CASE WHEN json_type(image, 'name') = 'VARCHAR' THEN image ->> 'name' END AS name,
        CASE WHEN json_type(image, 'phone_number') = 'VARCHAR' THEN image ->> 'phone_number' END AS phone_number,
        CASE WHEN json_type(image, 'updated_at') LIKE '%BIGINT' THEN TRY_CAST(image ->> 'updated_at' AS BIGINT) END
            AS updated_ms,
        CASE WHEN json_type(image, 'category_id') LIKE '%BIGINT' THEN TRY_CAST(image ->> 'category_id' AS BIGINT) END
            AS category_id,
        CASE WHEN json_type(image, 'unit_price') LIKE '%BIGINT' THEN TRY_CAST(image ->> 'unit_price' AS INT) END
            AS unit_price,
        CASE (image -> 'is_suggestion')::VARCHAR WHEN 'true' THEN true WHEN '1' THEN true
            WHEN 'false' THEN false WHEN '0' THEN false END AS is_suggestion
    FROM parts
)
SELECT * EXCLUDE (root, payload, source),
    epoch_ms(commit_ms) AS committed_at,
    epoch_ms(ordered_ms) AS ordered_at,
    CASE WHEN table_name = 'order_details' THEN order_id
         WHEN table_name IN ('orders', 'products') THEN text_id
         ELSE number_id::VARCHAR END AS row_id,
    CASE WHEN table_name = 'order_details' THEN line_product_id ELSE '' END AS product_id,
    CASE WHEN msg_value IS NULL THEN 'tombstone'
         WHEN root IS NULL THEN 'malformed'
         WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'no_row_change'
         WHEN db IS DISTINCT FROM 'cafe' OR table_name IS NULL OR table_name NOT IN (
             'store', 'payment_method', 'product_category', 'products', 'customers', 'orders', 'order_details'
         ) THEN 'out_of_scope'
         WHEN log_file IS NULL OR log_pos IS NULL OR log_row IS NULL THEN 'no_position'
         WHEN row_id IS NULL OR product_id IS NULL THEN 'no_key' END AS reason
FROM members
