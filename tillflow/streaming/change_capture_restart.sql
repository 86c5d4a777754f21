-- needs: cdc_snapshot, logged_changes
SELECT topic, op, count(*) AS n_events, count(DISTINCT msg_key) AS n_keys, count(*) FILTER (op = 'd') AS n_tombstones
FROM (
    SELECT topic, op, msg_key FROM cdc_snapshot
    UNION ALL SELECT 'mysql.cafe.' || table_name, op, row_id FROM logged_changes
) GROUP BY topic, op
