-- needs: replica_drift_report
WITH last_row AS (SELECT max({'log_file': log_file, 'log_pos': log_pos}) AS place FROM binlog_rows)
SELECT 'mysql.cafe.customers' AS topic, '{"id":' || id || '}' AS msg_key,
    unnest(CASE WHEN drift = 'extra' THEN [false, true] ELSE [false] END) AS is_tombstone,
    CASE drift WHEN 'missing' THEN 'c' WHEN 'extra' THEN 'd' ELSE 'u' END AS op,
    (SELECT coalesce(place.log_file, 0) FROM last_row) AS log_file,
    (SELECT coalesce(place.log_pos, 0) + 1 FROM last_row) AS log_pos,
    0 AS log_row
FROM replica_drift_report
