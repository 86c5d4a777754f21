-- needs: bound_fields
SELECT file_name, line_no, (min(stored_text) FILTER (place = 1))::BIGINT AS id,
    min(stored_text) FILTER (place = 2) AS name, min(stored_text) FILTER (place = 3) AS phone_number,
    TIMESTAMP '2026-06-01' AS updated_at,
    coalesce(list(column_name || ': ' || problem ORDER BY column_name) FILTER (problem IS NOT NULL), []) AS problems,
    bool_or(stored_text IS NULL) AS is_refused
FROM bound_fields WHERE target_table = 'customers' GROUP BY file_name, line_no
