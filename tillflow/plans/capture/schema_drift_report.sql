-- needs: change_messages, declared_columns
WITH declared AS (
    SELECT CASE table_name WHEN 'stores' THEN 'store' WHEN 'payment_methods' THEN 'payment_method'
        WHEN 'product_categories' THEN 'product_category' WHEN 'order_headers' THEN 'orders' ELSE table_name END
            AS table_name,
        replace(column_name, 'ordered_at', 'timestamp') AS member_name, true AS is_declared
    FROM declared_columns
), present AS (
    SELECT table_name, member_name, count(*) AS n, min(msg_time) AS first_seen, max(msg_time) AS last_seen
    FROM (SELECT table_name, msg_time, unnest(list_distinct(json_keys(image))) AS member_name FROM change_messages)
    GROUP BY ALL
), sizes AS (
    SELECT table_name, count(*) AS n_messages FROM change_messages GROUP BY ALL
)
SELECT table_name, member_name, coalesce(is_declared, false) AS is_declared, coalesce(n, 0) AS n_present,
    n_messages - n_present AS n_absent, first_seen, last_seen
FROM declared FULL JOIN present USING (table_name, member_name) JOIN sizes USING (table_name)
