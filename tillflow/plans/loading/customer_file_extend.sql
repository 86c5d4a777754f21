-- needs: csv_records
SELECT r.f[list_position(h.f, 'id')] AS id, r.f[list_position(h.f, 'name')] AS name,
    r.f[list_position(h.f, 'phone_number')] AS phone_number, r.f[list_position(h.f, 'tier')] AS tier,
    r.f[list_position(h.f, 'updated_at')] AS updated_at
FROM csv_records r
LEFT JOIN csv_records h ON h.file_name = r.file_name AND h.line_no = 1 AND h.target_table = 'customers'
WHERE r.target_table = 'customers' AND r.line_no <> 1 AND r.line_text <> ''
