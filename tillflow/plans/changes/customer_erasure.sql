-- needs: change_messages, logged_changes
WITH logged AS (
    SELECT *, CASE WHEN op = 'd' THEN old_row.customers.id ELSE new_row.customers.id END AS id
    FROM binlog_rows WHERE db_name = 'cafe' AND table_name = 'customers' AND op IN ('c', 'u', 'd') AND id IS NOT NULL
), published AS (
    SELECT *, CASE WHEN json_exists(msg_value, 'payload') THEN msg_value -> 'payload' ELSE msg_value::JSON END AS body
    FROM change_messages WHERE table_name = 'customers'
), closed AS (
    SELECT row_id::BIGINT AS id FROM (
        SELECT row_id, op, [0, seq] AS place FROM logged_changes WHERE table_name = 'customers'
        UNION ALL SELECT row_id, op, [1, seq] FROM published
    ) GROUP BY row_id HAVING arg_max(op, place) = 'd'
), records(source, id, names, phones) AS (
    SELECT 'customers', id, [name], [phone_number] FROM customers
    UNION ALL SELECT 'customers_resync', id, [name], [phone_number] FROM customers_resync
    UNION ALL SELECT 'binlog_rows', id, [old_row.customers.name, new_row.customers.name],
        [old_row.customers.phone_number, new_row.customers.phone_number] FROM logged
    UNION ALL SELECT 'topic_messages', number_id,
        list_transform(['$.before.name', '$.after.name'],
            lambda path: CASE WHEN json_type(body, path) = 'VARCHAR' THEN json_extract_string(body, path) END),
        list_transform(['$.before.phone_number', '$.after.phone_number'],
            lambda path: CASE WHEN json_type(body, path) = 'VARCHAR' THEN json_extract_string(body, path) END)
    FROM published
), gathered AS (
    SELECT source, id, id IN (FROM closed) AS is_closed, count(*) AS n_records,
        list_sort(list_distinct(flatten(list(names)))) AS names, list_sort(list_distinct(flatten(list(phones)))) AS phones
    FROM records GROUP BY source, id
)
SELECT * REPLACE (
    CASE WHEN is_closed AND len(names) > 0 THEN ['erased'] ELSE names END AS names,
    CASE WHEN is_closed AND len(phones) > 0 THEN ['erased'] ELSE phones END AS phones
) FROM gathered
