-- needs: logged_changes
SELECT r.db_name, r.table_name, r.op,
    CASE WHEN r.db_name <> 'cafe' THEN 'other_database' WHEN r.op NOT IN ('c', 'u', 'd') THEN 'schema_change'
         WHEN c.seq IS NULL THEN 'no_key' END AS skip_reason,
    count(*) AS n_rows, count(DISTINCT (log_file, log_pos, log_row)) AS n_positions
FROM binlog_rows r LEFT JOIN logged_changes c USING (log_file, log_pos, log_row) GROUP BY ALL
