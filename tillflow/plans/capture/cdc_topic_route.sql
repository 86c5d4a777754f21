-- needs: logged_changes
WITH per_key AS (
    SELECT 'mysql.cafe.' || table_name AS topic, CASE table_name WHEN 'customers' THEN to_json({id: row_id::BIGINT})
        WHEN 'order_details' THEN to_json({order_id: row_id}) ELSE to_json({id: row_id}) END::VARCHAR AS msg_key,
        count(*) AS n
    FROM logged_changes GROUP BY ALL
)
SELECT topic, sum(n)::BIGINT AS n_changes, count(*) AS n_keys, first(msg_key ORDER BY n DESC, msg_key) AS busiest_key,
    max(n) AS busiest_key_changes
FROM per_key GROUP BY topic
